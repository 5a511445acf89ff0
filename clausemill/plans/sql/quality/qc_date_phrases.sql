-- uses: effective_date, effective_date_iso, records
WITH compared AS (
    SELECT found.effective_date AS phrase, iso.effective_date AS iso_date, n,
           try_strptime(regexp_replace(phrase, '{space}+', ' ', 'g'), '%B %d, %Y')::DATE AS day
    FROM effective_date AS found JOIN effective_date_iso AS iso USING (folder_cik, filing_id, file_name)
    LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(*) AS n FROM records GROUP BY ALL)
        USING (folder_cik, filing_id, file_name)
)
SELECT CASE WHEN phrase = '' AND iso_date = 'unknown' THEN 'no_date'
            WHEN phrase = '' THEN 'iso_only'
            WHEN day IS NULL OR year(day) < 1
                 OR NOT regexp_full_match(phrase, '(?i)' || monthname(day) || '{space}+\d\d?,{space}+\d{4}')
            THEN 'not_a_date'
            WHEN day::VARCHAR = iso_date THEN 'agree' ELSE 'disagree' END AS verdict,
       count(*) AS n_documents, coalesce(sum(n), 0)::BIGINT AS n_records
FROM compared GROUP BY ALL
