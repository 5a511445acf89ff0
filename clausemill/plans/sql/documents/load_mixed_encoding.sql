-- uses: scan_attachments
WITH tried AS (
    SELECT *, try(decode(content)) AS as_utf8
    FROM attachments SEMI JOIN scan_attachments USING (folder_cik, filing_id, file_name)
)
SELECT folder_cik, filing_id, file_name,
       CASE WHEN as_utf8 IS NOT NULL THEN 'utf-8' WHEN content IS NOT NULL THEN 'latin-1' END AS encoding,
       regexp_replace(
           coalesce(as_utf8,
                    array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(content), '..')], ''), ''),
           '\r\n?', chr(10), 'g') AS decoded
FROM tried
