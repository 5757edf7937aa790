SELECT user_id, ts, lead(ts) OVER w AS next_ts, lead(has_answer) OVER w AS answered
FROM (SELECT user_id, ts, bool_or(action_text = 'answer') AS has_answer FROM user_actions WHERE ts IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY user_id ORDER BY ts)
