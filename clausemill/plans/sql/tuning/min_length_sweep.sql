-- uses: loan_sentences
SELECT min_length::INT AS min_length, count(sentence) AS n_rows, count(DISTINCT folder_cik) AS n_firms
FROM range(0, 201, 10) AS limits(min_length)
LEFT JOIN (SELECT DISTINCT folder_cik, sentence FROM loan_sentences WHERE has_keywords AND len(noise) = 0)
       ON length(sentence) >= min_length
GROUP BY ALL
