-- uses: loan_sentences, effective_date
SELECT * FROM loan_sentences JOIN effective_date USING (folder_cik, filing_id, file_name)
WHERE is_kept
QUALIFY sentence_no = min(sentence_no) OVER (PARTITION BY folder_cik, filing_id, file_name, sentence)
