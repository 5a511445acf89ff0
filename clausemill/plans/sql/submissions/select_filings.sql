-- uses: index_entries
SELECT cik, file_path, accession, filing_id, min(date_filed) AS date_filed
FROM index_entries
WHERE form_type = '8-K' AND date_filed BETWEEN DATE '2004-01-01' AND DATE '2004-03-31'
GROUP BY ALL
