-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no, sentence, has_supplier, has_customer, has_core AS has_supply_chain
FROM loan_sentences WHERE is_basic
