SELECT user_id, date_trunc('second', ts) AS ts, action_text FROM user_actions
