SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, action_type,
       count(*) AS action_count, max(ts) AS last_ts
FROM (
    SELECT ts, action_type, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${timed_actions}
)
GROUP BY ALL
