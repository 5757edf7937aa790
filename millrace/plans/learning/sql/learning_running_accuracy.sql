SELECT row_id, user_id, row_number() OVER w AS answer_nbr, avg(answered_correctly) OVER w AS running_rate
FROM ${answers}
WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, row_id)
