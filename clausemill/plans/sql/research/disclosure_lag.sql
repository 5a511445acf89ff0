-- uses: dated_contracts, filing_dates
SELECT folder_cik, filing_id, file_name, effective_on, date_filed, (date_filed - effective_on)::INT AS lag_days
FROM dated_contracts NATURAL JOIN filing_dates
