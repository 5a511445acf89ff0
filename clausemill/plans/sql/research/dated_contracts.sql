-- uses: announced_dates
SELECT folder_cik, filing_id, file_name, filing_id || '_' || file_name AS contract_id, dates[1] AS effective_on,
       list_filter(dates, lambda day: day < dates[1])[1] AS cited_on
FROM announced_dates WHERE reading = 'plain' AND len(dates) > 0
