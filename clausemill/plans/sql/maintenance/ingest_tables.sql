-- uses: scan_attachments
WITH stored AS (
    SELECT 'attachments' AS stored_in, concat_ws('/', folder_cik, filing_id, file_name) AS path, folder_cik,
           coalesce(role, 'not_listed') AS role, content IS NULL AS is_lost,
           if(role = 'envelope_copy', regexp_replace(decode(content, 'ignore'), '\r\n?', chr(10), 'g'), NULL) AS raw
    FROM attachments LEFT JOIN (SELECT DISTINCT folder_cik, filing_id, file_name, role FROM scan_attachments)
         USING (folder_cik, filing_id, file_name)
    UNION ALL
    SELECT 'envelopes', path, folder_cik, if(len(string_split(path, '/')) > 2, 'envelope_copy', 'envelope'),
           raw IS NULL, raw
    FROM envelopes
)
SELECT stored_in, path, folder_cik, role,
       CASE WHEN regexp_matches(raw, '(?s)<SEC-HEADER>.*</SEC-HEADER>')
            THEN regexp_extract(raw, '(?s)<SEC-HEADER>(.*?)</SEC-HEADER>', 1) END AS header,
       CASE WHEN is_lost THEN 'No content was stored' END AS error
FROM stored
