-- uses: loan_exhibits, records, envelope_filers
WITH codes AS (
    SELECT cik, sic_code FROM envelope_filers WHERE sic_code IS NOT NULL GROUP BY cik, sic_code
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY count(*) DESC, sic_code) = 1
), files AS (
    SELECT folder_cik, coalesce(sic_code, 'unknown') AS code, period AS year, has_record
    FROM loan_exhibits
    NATURAL LEFT JOIN (SELECT DISTINCT folder_cik, filing_id, file_name, true AS has_record FROM records)
    LEFT JOIN codes ON cik = ltrim(folder_cik, '0')
)
SELECT coalesce(code, 'all') AS industry, coalesce(year, 'all') AS period, count(DISTINCT folder_cik) AS n_firms,
       count(*) AS n_loan_exhibits, count(has_record) AS n_with_records, count(has_record) / count(*) AS share
FROM files GROUP BY CUBE (code, year) HAVING count(*) > 0
