-- uses: scan_firms, folder_filers, clean_firm_map
SELECT folder_cik, envelope_path, coalesce(header_cik, ltrim(folder_cik, '0')) AS firm_id,
       coalesce(header_name, company_name, 'unknown') AS firm_name,
       CASE WHEN header_name IS NOT NULL THEN 'header'
            WHEN company_name IS NOT NULL THEN 'map' ELSE 'none' END AS name_source
FROM scan_firms LEFT JOIN folder_filers USING (folder_cik)
LEFT JOIN clean_firm_map ON cik = coalesce(header_cik, ltrim(folder_cik, '0'))
