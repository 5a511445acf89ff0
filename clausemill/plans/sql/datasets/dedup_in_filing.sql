-- uses: records
SELECT folder_cik, filing_id, sentence, contract_id, effective_date, count(*) OVER copies AS n_files
FROM records
WINDOW copies AS (PARTITION BY folder_cik, filing_id, sentence)
QUALIFY row_number() OVER (copies ORDER BY right(file_name, 3), file_name) = 1
