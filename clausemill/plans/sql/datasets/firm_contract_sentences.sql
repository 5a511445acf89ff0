-- uses: first_copies, load_firm_map
SELECT folder_cik AS firm_id, coalesce(company_name, 'unknown') AS firm_name, contract_id, effective_date, sentence
FROM first_copies LEFT JOIN load_firm_map ON cik = folder_cik
