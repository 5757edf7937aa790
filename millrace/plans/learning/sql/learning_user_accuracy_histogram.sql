WITH learners AS (
    SELECT sum(answered_correctly) AS correct, count(*) AS n FROM learning_log WHERE answered_correctly IN (0, 1) GROUP BY user_id
)
SELECT i::INT AS bin_nbr, i / 30 AS lower_edge, (i + 1) / 30 AS upper_edge, count(n) AS learner_count
FROM range(30) r(i)
LEFT JOIN learners ON correct * 30 >= i * n AND (correct * 30 < (i + 1) * n OR i = 29)
GROUP BY i
