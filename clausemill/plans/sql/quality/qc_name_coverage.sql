-- uses: first_copies, load_firm_map
WITH firms AS (
    SELECT firm_id, n_rows,
           CASE WHEN company_name IS NOT NULL THEN 'matched' WHEN cik IS NOT NULL THEN 'blank_name'
                WHEN ltrim(firm_id, '0') IN (SELECT ltrim(cik, '0') FROM load_firm_map) THEN 'padding_differs'
                ELSE 'absent' END AS status
    FROM (SELECT folder_cik AS firm_id, count(*) AS n_rows FROM first_copies GROUP BY ALL)
    LEFT JOIN load_firm_map ON cik = firm_id
)
SELECT *, avg((status = 'matched')::INT) OVER () AS match_rate FROM firms
