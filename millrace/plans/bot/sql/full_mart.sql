SELECT user_id, ts, action_type, content, m.next_ts,
       CASE WHEN action_type = 'question' AND m.answered THEN date_diff('microsecond', ts, m.next_ts) / 1e6 END AS seconds,
       i.language_code, i.country, i.first_seen
FROM (SELECT user_id, ts, action_type, arg_max(content, action_id) AS content FROM ${typed_actions} GROUP BY ALL)
JOIN ${next_moments} m USING (user_id, ts)
LEFT JOIN user_info i USING (user_id)
