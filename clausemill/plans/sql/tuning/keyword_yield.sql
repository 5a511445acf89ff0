-- uses: listed_terms, term_mentions, records
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY folder_cik, filing_id, file_name, sentence_no, kind) AS n_of_kind
    FROM term_mentions JOIN records USING (folder_cik, filing_id, file_name, sentence_no)
)
SELECT term, kind, count(sentence) AS n_records, count(DISTINCT folder_cik) AS n_firms,
       count(*) FILTER (n_of_kind = 1 AND NOT has_core) AS n_sole
FROM listed_terms LEFT JOIN uses USING (term, kind) GROUP BY term, kind
