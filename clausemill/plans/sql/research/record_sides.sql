-- uses: records, match_party
SELECT *, coalesce('upstream' IN sides, false) AS is_upstream, coalesce('downstream' IN sides, false) AS is_downstream
FROM records
NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, sentence_no, list(side) AS sides
                   FROM match_party GROUP BY ALL)
