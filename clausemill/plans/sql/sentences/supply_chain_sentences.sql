-- uses: judged_sentences, scan_attachments
SELECT folder_cik, filing_id, file_name,
       row_number() OVER (PARTITION BY folder_cik, filing_id, file_name ORDER BY min(sentence_no))::INT AS position,
       role, sentence
FROM judged_sentences JOIN scan_attachments USING (folder_cik, filing_id, file_name)
WHERE reading = 'plain' AND is_kept
GROUP BY folder_cik, filing_id, file_name, role, sentence
