-- uses: scan_attachments, extract_text, loan_gate, records, first_copies
SELECT folder_cik, filing_id, file_name,
       CASE WHEN role IS NULL THEN 'not_listed' WHEN role <> 'exhibit' THEN role
            WHEN content IS NULL THEN 'unreadable' WHEN text = '' THEN 'empty'
            WHEN loan_words IS NULL THEN 'no_loan_word' WHEN found IS NULL THEN 'no_sentences'
            WHEN written IS NULL THEN 'only_repeats' ELSE 'written' END AS outcome,
       coalesce(found, 0) AS n_found, coalesce(written, 0) AS n_written
FROM attachments NATURAL LEFT JOIN scan_attachments NATURAL LEFT JOIN extract_text NATURAL LEFT JOIN loan_gate
NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(*) AS found FROM records GROUP BY ALL)
NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(*) AS written FROM first_copies GROUP BY ALL)
