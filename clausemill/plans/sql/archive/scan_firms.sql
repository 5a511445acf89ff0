-- uses: scan_attachments
SELECT folder_cik, count(DISTINCT filing_id) AS n_filings, count(*) AS n_files,
       count(*) FILTER (role = 'exhibit') AS n_exhibits, coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes
FROM attachments LEFT JOIN scan_attachments USING (folder_cik, filing_id, file_name)
WHERE regexp_full_match(folder_cik, '[0-9]+')
GROUP BY folder_cik
