-- uses: envelope_headers, explode_submissions, filing_catalog
WITH counts AS (
    SELECT path, accession, document_count AS n_declared,
           (SELECT count(*) FROM explode_submissions WHERE path = header.path)::INT AS n_enclosed,
           (SELECT count(DISTINCT sequence) FROM filing_catalog NATURAL JOIN attachments
            WHERE octet_length(content) > 0
              AND folder_cik = header.folder_cik AND accession = header.accession)::INT AS n_unpacked
    FROM envelope_headers AS header
)
SELECT path, n_declared, n_enclosed, n_unpacked,
       CASE WHEN accession IS NULL OR n_declared IS NULL THEN 'bad_header'
            WHEN n_enclosed <> n_declared THEN 'count_mismatch'
            WHEN n_unpacked = 0 THEN 'not_unpacked'
            WHEN n_unpacked < n_declared THEN 'files_missing'
            WHEN n_unpacked > n_declared THEN 'extra_files'
            ELSE 'ok' END AS status
FROM counts
