-- uses: loan_sentences
SELECT folder_cik, filing_id, file_name, sentence_no, sentence, has_core, has_party, has_operational
FROM loan_sentences WHERE is_long AND has_keywords
