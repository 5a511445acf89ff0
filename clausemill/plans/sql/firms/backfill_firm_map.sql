-- uses: clean_firm_map, envelope_filers, envelope_headers
SELECT cik, company_name, 'map' AS name_source FROM clean_firm_map
UNION ALL
SELECT cik, first(company_name ORDER BY filed_date DESC NULLS LAST, path, filer_no), 'header'
FROM envelope_filers JOIN envelope_headers USING (path) ANTI JOIN clean_firm_map USING (cik)
WHERE cik IS NOT NULL AND company_name IS NOT NULL
GROUP BY cik
