-- uses: folder_filers
SELECT folder_cik, header_name FROM folder_filers WHERE header_name IS NOT NULL
