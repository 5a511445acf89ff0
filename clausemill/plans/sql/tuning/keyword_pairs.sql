-- uses: term_mentions, records
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n_with_term
    FROM term_mentions SEMI JOIN records USING (folder_cik, filing_id, file_name, sentence_no)
)
SELECT party.term AS party_term, operational.term AS operational_term, count(*) AS n_records,
       count(DISTINCT folder_cik) AS n_firms,
       count(*) * (SELECT count(*) FROM records) / min(party.n_with_term * operational.n_with_term) AS lift
FROM uses AS party JOIN uses AS operational USING (folder_cik, filing_id, file_name, sentence_no)
WHERE party.kind = 'party' AND operational.kind = 'operational'
GROUP BY party.term, operational.term
