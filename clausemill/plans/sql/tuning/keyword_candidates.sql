-- uses: loan_sentences, listed_terms
WITH counts AS (
    SELECT word, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_other
    FROM (SELECT DISTINCT sentence, is_kept, unnest(regexp_extract_all(lower(sentence), '\pL+')) AS word
          FROM loan_sentences WHERE is_long)
    GROUP BY word
    HAVING length(word) >= 4 AND n_kept >= 5 AND n_other >= 5
)
SELECT word, row_number() OVER (ORDER BY n_kept / n_other DESC, word)::INT AS position, n_kept, n_other,
       n_kept / n_other AS ratio
FROM counts ANTI JOIN listed_terms ON regexp_matches('<' || word || '>', regex)
QUALIFY position <= 100
