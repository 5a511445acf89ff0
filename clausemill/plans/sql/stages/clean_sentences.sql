-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no, sentence, as_filed FROM loan_sentences WHERE sentence <> as_filed
