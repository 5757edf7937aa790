WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ${timed_actions}
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS action_count,
       count(*) FILTER (action_type = 'question') AS questions_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session_nbr FROM marked)
GROUP BY user_id, session_nbr
