-- uses: scan_attachments
WITH parsed AS (
    SELECT unnest(regexp_extract(split_part(split_part(regexp_replace(url, '{edges}', '', 'g'), '?', 1), '#', 1),
                                 'data/([0-9]+)/([0-9]{18})/([^/]*\.(?:htm|txt))$', ['cik', 'filing_id', 'original_name']))
    FROM exhibit_links
), links AS (
    SELECT cik, filing_id, original_name, count(*) AS n_links FROM parsed WHERE cik <> '' GROUP BY ALL
)
SELECT cik, filing_id, original_name, filing_id || '_' || left(original_name, -4) AS contract_id, n_links,
       (SELECT min(file_name) FROM scan_attachments AS listed
        WHERE folder_cik = cik AND listed.filing_id = links.filing_id
          AND ends_with(file_name, '_' || original_name)) AS file_name
FROM links
