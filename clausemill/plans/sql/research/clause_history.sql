-- uses: records, filing_dates
SELECT folder_cik, sentence, count(*) AS n_contracts, min(date_filed) AS first_filed, max(date_filed) AS last_filed,
       first(contract_id ORDER BY date_filed NULLS LAST, filing_id, right(file_name, 3), file_name) AS earliest_contract_id
FROM records NATURAL JOIN filing_dates GROUP BY ALL
