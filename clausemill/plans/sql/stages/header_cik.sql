-- uses: folder_filers
SELECT folder_cik, header_cik, header_cik <> ltrim(folder_cik, '0') AS differs
FROM folder_filers WHERE header_cik IS NOT NULL
