-- uses: date_phrases
SELECT coalesce(period, 'all') AS period, count(*) AS n_documents,
       count(*) FILTER (in_header <> '') AS n_in_header, count(*) FILTER (anywhere <> '') AS n_anywhere,
       n_in_header / nullif(n_anywhere, 0) AS coverage, coverage >= 0.99 AS meets_target
FROM date_phrases GROUP BY ROLLUP (date_phrases.period)
