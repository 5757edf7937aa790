SELECT dimension, group_value, count(*) AS answer_count, count(*) FILTER (answered_correctly = 1) AS correct_count,
       count(*) FILTER (answered_correctly = 0) AS wrong_count, avg(answered_correctly) AS correct_rate
FROM (
    SELECT answered_correctly, unnest(['explanation', 'user_answer', 'task_container']) AS dimension,
           unnest([prior_question_had_explanation::VARCHAR, user_answer::VARCHAR, task_container_id::VARCHAR]) AS group_value
    FROM ${answers}
)
WHERE group_value IS NOT NULL
GROUP BY ALL
