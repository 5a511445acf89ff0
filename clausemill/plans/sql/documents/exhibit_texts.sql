-- uses: scan_attachments, extract_text
SELECT * FROM scan_attachments JOIN extract_text USING (folder_cik, filing_id, file_name) WHERE role = 'exhibit'
