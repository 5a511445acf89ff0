-- uses: loan_sentences
SELECT period, count(*) FILTER (is_basic AND is_kept) AS n_both,
       count(*) FILTER (is_basic AND NOT is_kept) AS n_basic_only,
       count(*) FILTER (is_kept AND NOT is_basic) AS n_current_only,
       count(*) FILTER (NOT is_basic AND NOT is_kept) AS n_neither,
       n_both / nullif(n_both + n_basic_only + n_current_only, 0) AS overlap
FROM loan_sentences GROUP BY period
