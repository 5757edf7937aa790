SELECT action_id, user_id, action_type, row_number() OVER w AS step,
       lag(action_type) OVER w AS previous_type, lag(action_type, 2) OVER w AS earlier_type
FROM ${typed_actions}
WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, action_id)
