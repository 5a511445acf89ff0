-- uses: index_entries
WITH wanted AS (
    SELECT cik, filing_id, min(date_filed) AS date_filed FROM index_entries WHERE form_type = '8-K' GROUP BY ALL
)
SELECT *, CASE WHEN EXISTS (FROM envelopes WHERE raw IS NOT NULL AND folder_cik = cik
                            AND replace(regexp_replace(string_split(path, '/')[-1], '\.txt$', ''), '-', '') = filing_id)
               THEN 'not_unpacked' ELSE 'not_downloaded' END AS status
FROM wanted
WHERE NOT EXISTS (FROM attachments WHERE folder_cik = cik AND replace(attachments.filing_id, '-', '') = wanted.filing_id)
