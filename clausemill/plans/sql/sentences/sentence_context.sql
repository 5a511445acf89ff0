-- uses: loan_sentences, records
WITH neighbours AS (
    SELECT folder_cik, filing_id, file_name, sentence_no,
           lag(sentence) OVER file AS previous_sentence, sentence, lead(sentence) OVER file AS next_sentence
    FROM loan_sentences
    WINDOW file AS (PARTITION BY folder_cik, filing_id, file_name ORDER BY sentence_no)
)
SELECT * FROM neighbours SEMI JOIN records USING (folder_cik, filing_id, file_name, sentence_no)
