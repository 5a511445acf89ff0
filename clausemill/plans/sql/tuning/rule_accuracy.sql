-- uses: sentence_labels, judged_sentences
WITH verdicts AS (
    SELECT label, unnest(['basic', 'keywords', 'full']) AS rule_name,
           unnest([is_basic, has_keywords, is_kept]) AS accepted
    FROM sentence_labels JOIN judged_sentences USING (sentence) WHERE reading = 'reviewed'
)
SELECT rule_name, count(*) FILTER (accepted AND label) AS true_pos,
       count(*) FILTER (accepted AND NOT label) AS false_pos,
       count(*) FILTER (label AND NOT accepted) AS false_neg, count(*) FILTER (NOT label AND NOT accepted) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (SELECT unnest(['basic', 'keywords', 'full']) AS rule_name) LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
