-- uses: scan_attachments, pick_envelope
WITH lost AS (
    SELECT concat_ws('/', folder_cik, filing_id, file_name) AS path, folder_cik, coalesce(role, 'not_listed') AS role,
           false AS is_picked
    FROM (SELECT folder_cik, filing_id, file_name FROM attachments WHERE content IS NULL)
    LEFT JOIN scan_attachments USING (folder_cik, filing_id, file_name)
    UNION ALL
    SELECT path, folder_cik, if(len(string_split(path, '/')) > 2, 'envelope_copy', 'envelope'),
           path IS NOT DISTINCT FROM envelope_path
    FROM envelopes LEFT JOIN pick_envelope USING (folder_cik) WHERE raw IS NULL
)
SELECT path, folder_cik, min(role) AS role, bool_or(is_picked) AS identifies_firm, 'No content was stored' AS error
FROM lost GROUP BY path, folder_cik
