-- uses: scan_attachments, load_mixed_encoding, without_markup
SELECT folder_cik, filing_id, file_name,
       CASE WHEN ends_with(file_name, '.htm') THEN visible ELSE decoded END AS raw_text
FROM scan_attachments NATURAL JOIN load_mixed_encoding JOIN without_markup USING (decoded)
WHERE role = 'exhibit'
