SELECT sentence, avg(is_relevant::INT) > 0.5 AS label
FROM (SELECT DISTINCT review_id, sentence, is_relevant FROM sentence_reviews WHERE sentence IS NOT NULL)
GROUP BY sentence HAVING avg(is_relevant::INT) <> 0.5
