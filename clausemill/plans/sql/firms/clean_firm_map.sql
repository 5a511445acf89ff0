WITH stripped AS (
    SELECT line_no, regexp_replace(cik, '{edges}', '', 'g') AS padded,
           regexp_replace(company_name, '{edges}', '', 'g') AS name
    FROM firm_map
)
SELECT ltrim(padded, '0') AS cik, first(name ORDER BY line_no) AS company_name, count(DISTINCT lower(name)) AS n_names
FROM stripped
WHERE regexp_full_match(padded, '\d+') AND ltrim(padded, '0') <> '' AND name <> ''
GROUP BY ALL
