-- uses: records
SELECT lower(regexp_replace(sentence, '{space}+', ' ', 'g')) AS clause,
       count(DISTINCT folder_cik) AS n_firms, count(DISTINCT filing_id) AS n_filings, count(*) AS n_records,
       min(filing_year) AS first_year, max(filing_year) AS last_year
FROM records GROUP BY ALL HAVING n_firms >= 3 AND n_filings >= 3
