WITH entries AS (
    SELECT user_id, ts, action_type, arg_max(action_text, action_id) AS action_text FROM ${timed_actions} GROUP BY ALL
), moments AS (
    SELECT user_id, ts, CASE WHEN lead(has_answer) OVER w THEN date_diff('microsecond', ts, lead(ts) OVER w) / 1e6 END AS wait
    FROM (SELECT user_id, ts, bool_or(action_type = 'answer') AS has_answer FROM entries GROUP BY ALL)
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, ts, action_type,
       CASE WHEN action_type = 'question' THEN substr(action_text, 10) ELSE action_text END AS content,
       CASE WHEN action_type = 'question' THEN wait END AS response_time_seconds,
       language_code, country, first_seen, coalesce(action_type = 'question' AND wait < 5, false) AS is_successful
FROM entries
JOIN moments USING (user_id, ts)
LEFT JOIN user_info USING (user_id)
