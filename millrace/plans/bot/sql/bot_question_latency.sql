SELECT q.action_id AS question_id, a.action_id AS answer_id, q.user_id, q.ts AS question_time,
       substr(q.action_text, 10) AS question, a.ts AS answer_time, q.country,
       date_diff('microsecond', q.ts, a.ts) / 1e6 AS response_time_seconds,
       date_trunc('hour', q.ts) AS hour_start, date_trunc('day', q.ts)::TIMESTAMP AS day_start
FROM user_actions q
JOIN ${next_moments} m ON m.user_id = q.user_id AND m.ts = q.ts
JOIN user_actions a ON a.user_id = q.user_id AND a.ts = m.next_ts
WHERE starts_with(q.action_text, 'question:') AND a.action_text = 'answer'
