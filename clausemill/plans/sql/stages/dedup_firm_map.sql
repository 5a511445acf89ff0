SELECT line_no, cik, company_name, row_number() OVER (PARTITION BY cik ORDER BY line_no) = 1 AS is_used
FROM firm_map WHERE cik <> ''
