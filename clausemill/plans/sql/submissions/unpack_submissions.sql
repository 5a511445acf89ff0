-- uses: unpacked_files
SELECT folder_cik, filing_id, file_name, filing_quarter, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM unpacked_files
