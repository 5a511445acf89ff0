-- uses: scan_attachments
SELECT folder_cik, filing_id, file_name,
       regexp_replace(coalesce(decode(content, 'ignore'), ''), '\r\n?', chr(10), 'g') AS decoded,
       octet_length(content) AS n_bytes, length(decoded)::INT AS n_chars
FROM attachments SEMI JOIN scan_attachments USING (folder_cik, filing_id, file_name)
