-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no,
       is_legal, is_table, is_list, is_dots, is_page_number, is_garbage, is_definition, noise[1] AS reason
FROM loan_sentences WHERE is_long
