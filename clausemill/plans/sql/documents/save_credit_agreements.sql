-- uses: loan_exhibits, filing_catalog, effective_date
SELECT folder_cik, filing_id, file_name, contract_id, filing_year, effective_date.effective_date,
       length(text)::INT AS n_chars, md5(content) AS content_md5
FROM loan_exhibits NATURAL JOIN effective_date NATURAL JOIN attachments
SEMI JOIN (FROM filing_catalog WHERE is_material_contract) USING (folder_cik, filing_id, file_name)
