-- uses: announced_dates
SELECT folder_cik, filing_id, file_name, coalesce(dates[1]::VARCHAR, 'unknown') AS effective_date
FROM announced_dates WHERE reading = 'plain'
