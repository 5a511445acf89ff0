-- uses: records
SELECT folder_cik, filing_id, file_name,
       row_number() OVER (PARTITION BY folder_cik, filing_id, file_name ORDER BY sentence_no)::INT AS position, sentence
FROM records
