SELECT folder_cik, filing_id, file_name, content, fetched_at
FROM (FROM attachments UNION ALL BY NAME FROM redownloads WHERE content IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY folder_cik, filing_id, file_name
                           ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST) = 1
