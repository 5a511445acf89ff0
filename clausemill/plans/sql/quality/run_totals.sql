-- uses: scan_firms, exhibit_texts, loan_exhibits, loan_sentences, records, first_copies
SELECT (SELECT count(*) FROM scan_firms) AS n_firms,
       (SELECT count(*) FROM exhibit_texts) AS n_exhibits,
       (SELECT count(*) FROM loan_exhibits) AS n_loan_exhibits,
       count(*) AS n_sentences,
       count(*) FILTER (is_long) AS n_long_enough,
       count(*) FILTER (is_long AND has_keywords) AS n_relevant,
       count(*) FILTER (is_kept) AS n_noise_free,
       (SELECT count(*) FROM records) AS n_records,
       (SELECT count(*) FROM first_copies) AS n_rows
FROM loan_sentences
