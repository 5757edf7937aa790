SELECT user_id, date_trunc('hour', ts) AS hour_start, count(*) AS action_count,
       count(*) FILTER (action_type = 'question') AS questions_count,
       count(*) FILTER (action_type = 'answer') AS answers_count,
       count(*) FILTER (action_type = 'error') AS errors_count
FROM ${typed_actions}
GROUP BY ALL
