-- uses: date_phrases
SELECT folder_cik, filing_id, file_name, regexp_replace(in_header, '{edges}', '', 'g') AS effective_date
FROM date_phrases
