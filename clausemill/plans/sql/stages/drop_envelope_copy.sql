-- uses: scan_attachments
SELECT folder_cik, filing_id, file_name
FROM scan_attachments WHERE replace(left(file_name, -4), '-', '') <> replace(filing_id, '-', '')
