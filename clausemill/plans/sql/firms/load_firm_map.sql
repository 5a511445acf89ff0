SELECT cik, nullif(first(company_name ORDER BY line_no), '') AS company_name, count(*) AS n_entries
FROM firm_map WHERE cik <> '' GROUP BY cik
