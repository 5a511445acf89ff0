-- uses: missed_pages, judged_sentences, contract_sentences
SELECT folder_cik, filing_id, file_name, visible AS text, coalesce(n_strict, 0) AS n_strict,
       CASE WHEN regexp_matches(visible, '(?i){start}(loan|credit|facility|agreement|indenture){end}')
            THEN coalesce(n_kept, 0) ELSE 0 END AS n_lenient
FROM missed_pages
NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(*) AS n_strict FROM contract_sentences GROUP BY ALL)
NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(DISTINCT sentence) AS n_kept
                   FROM judged_sentences WHERE reading = 'lenient' AND is_kept GROUP BY ALL)
