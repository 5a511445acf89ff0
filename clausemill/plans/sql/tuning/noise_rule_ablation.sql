-- uses: loan_sentences
SELECT noise_rule, count(sentence) AS n_matched, count(*) FILTER (noise[1] = noise_rule) AS n_first,
       count(*) FILTER (len(noise) = 1) AS n_alone,
       count(DISTINCT (folder_cik, sentence)) FILTER (len(noise) = 1) AS n_rows_gained
FROM (SELECT unnest(['legal', 'table', 'list', 'dots', 'page_number', 'garbage', 'definition']) AS noise_rule)
LEFT JOIN (SELECT *, unnest(noise) AS noise_rule FROM loan_sentences WHERE is_long AND has_keywords) USING (noise_rule)
GROUP BY noise_rule
