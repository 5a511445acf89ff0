-- uses: first_copies
SELECT folder_cik, filing_id, file_name, sentence, effective_date, n_files FROM first_copies
