-- uses: judged_sentences, prefer_txt, quarantine_garbled, announced_dates, load_firm_map
SELECT folder_cik AS firm_id, coalesce(company_name, 'unknown') AS firm_name, filing_id AS contract_id,
       first(coalesce(dates[1]::VARCHAR, 'unknown') ORDER BY file_name) AS effective_date, sentence
FROM judged_sentences
JOIN prefer_txt USING (folder_cik, filing_id, file_name)
JOIN quarantine_garbled USING (folder_cik, filing_id, file_name)
JOIN announced_dates USING (reading, folder_cik, filing_id, file_name)
LEFT JOIN load_firm_map ON cik = folder_cik
WHERE reading = 'normalized' AND is_basic AND NOT is_garbled
GROUP BY ALL
