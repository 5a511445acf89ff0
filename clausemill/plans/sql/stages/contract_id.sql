-- uses: scan_attachments
SELECT folder_cik, filing_id, file_name, contract_id FROM scan_attachments WHERE role = 'exhibit'
