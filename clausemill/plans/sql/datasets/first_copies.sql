-- uses: records
SELECT *, count(*) OVER (PARTITION BY folder_cik, sentence) AS n_files
FROM records
QUALIFY row_number() OVER (PARTITION BY folder_cik, sentence ORDER BY filing_id, right(file_name, 3), file_name) = 1
