-- uses: loan_exhibits
SELECT folder_cik, filing_id, file_name, array_to_string(list_sort(found), ',') AS loan_words,
       length(text)::INT AS n_chars
FROM loan_exhibits
