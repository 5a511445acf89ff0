-- uses: scan_firms, load_firm_map
SELECT folder_cik AS firm_id, coalesce(company_name, 'unknown') AS firm_name
FROM scan_firms LEFT JOIN load_firm_map ON cik = folder_cik
