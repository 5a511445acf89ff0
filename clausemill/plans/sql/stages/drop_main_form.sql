-- uses: scan_attachments
SELECT folder_cik, filing_id, file_name FROM scan_attachments WHERE role <> 'main_form'
