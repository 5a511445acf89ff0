-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no, sentence FROM loan_sentences WHERE is_kept
