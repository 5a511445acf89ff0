-- uses: scan_attachments, loan_exhibits, record_sides
WITH years AS (
    SELECT folder_cik, unnest(range(min(filing_year), max(filing_year) + 1))::INT AS filing_year
    FROM scan_attachments GROUP BY folder_cik
), loans AS (
    SELECT folder_cik, filing_year, count(*) AS n_files FROM loan_exhibits GROUP BY ALL
), uses AS (
    SELECT *, min(filing_year) OVER (PARTITION BY folder_cik, sentence) AS first_year FROM record_sides
)
SELECT folder_cik, filing_year, coalesce(min(n_files), 0) AS n_loan_exhibits, count(sentence) AS n_records,
       count(*) FILTER (is_upstream) AS n_upstream, count(*) FILTER (is_downstream) AS n_downstream,
       count(*) FILTER (has_core) AS n_core, count(DISTINCT sentence) FILTER (first_year = filing_year) AS n_new
FROM years LEFT JOIN loans USING (folder_cik, filing_year) LEFT JOIN uses USING (folder_cik, filing_year)
GROUP BY folder_cik, filing_year
