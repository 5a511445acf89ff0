-- uses: judged_sentences, loan_exhibits
SELECT judged_sentences.*, contract_id, filing_year, period
FROM judged_sentences JOIN loan_exhibits USING (folder_cik, filing_id, file_name)
WHERE reading = 'plain'
