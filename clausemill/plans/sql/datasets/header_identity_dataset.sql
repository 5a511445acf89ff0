-- uses: first_copies, firm_identity
SELECT folder_cik, firm_id, firm_name, contract_id, effective_date, sentence
FROM first_copies JOIN firm_identity USING (folder_cik)
