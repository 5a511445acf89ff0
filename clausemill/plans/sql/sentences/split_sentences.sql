-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no, sentence, length(sentence)::INT AS n_chars FROM loan_sentences
