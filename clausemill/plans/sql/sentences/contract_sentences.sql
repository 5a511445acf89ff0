-- uses: records
SELECT folder_cik, filing_id, file_name, sentence_no, contract_id, effective_date, sentence FROM records
