-- uses: records
SELECT filing_id, file_name, sentence, first(effective_date ORDER BY folder_cik) AS effective_date,
       count(*) AS n_firms, string_agg(folder_cik, ',' ORDER BY folder_cik) AS firm_ids
FROM records GROUP BY ALL
