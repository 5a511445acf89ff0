-- uses: loan_sentences
WITH terms AS (
    SELECT rule_set, category, trim(lower(regexp_replace(term, '{space}+', ' ', 'g'))) AS wording
    FROM keyword_terms WHERE wording <> ''
), pairs AS (
    SELECT DISTINCT folder_cik, sentence, has_core, has_party, has_operational, is_kept
    FROM loan_sentences WHERE is_long AND len(noise) = 0
), hits AS (
    SELECT rule_set, sentence, list(category) AS categories
    FROM (SELECT DISTINCT sentence, lower(regexp_replace(sentence, '{space}+', ' ', 'g')) AS clause FROM pairs)
    JOIN terms ON contains(clause, wording)
    WHERE regexp_matches(replace(clause, wording, 'TERM'), '{start}TERM{end}')
    GROUP BY ALL
), judged AS (
    SELECT rule_set, is_kept,
           (has_core OR 'core' IN categories
            OR ((has_party OR 'party' IN categories) AND (has_operational OR 'operational' IN categories)))
           AND 'noise' NOT IN categories AS is_kept_now
    FROM pairs JOIN hits USING (sentence)
), effects AS (
    SELECT rule_set, count(*) FILTER (is_kept_now AND NOT is_kept) AS n_gained,
           count(*) FILTER (is_kept AND NOT is_kept_now) AS n_lost
    FROM (SELECT DISTINCT rule_set FROM keyword_terms) LEFT JOIN judged USING (rule_set) GROUP BY rule_set
)
SELECT rule_set, (SELECT count(*) FROM pairs WHERE is_kept) + n_gained - n_lost AS n_rows, n_gained, n_lost FROM effects
