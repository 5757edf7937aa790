WITH matched AS (
    SELECT q.action_id AS question_id, q.user_id, q.ts AS question_time, a.answer_id, a.ts AS answer_time,
           a.ts <= q.ts + INTERVAL 1 HOUR AS in_time
    FROM (SELECT * FROM ${timed_actions} WHERE action_type = 'question') q
    ASOF LEFT JOIN (
        SELECT user_id, ts, min(action_id) AS answer_id FROM ${timed_actions} WHERE action_type = 'answer' GROUP BY ALL
    ) a ON q.user_id = a.user_id AND q.ts < a.ts
)
SELECT question_id, user_id, question_time,
       CASE WHEN in_time THEN answer_id END AS answer_id,
       CASE WHEN in_time THEN answer_time END AS answer_time,
       CASE WHEN in_time THEN date_diff('microsecond', question_time, answer_time) / 1e6 END AS response_time_seconds
FROM matched
