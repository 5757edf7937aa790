SELECT s.*, date_trunc('hour', newest) AS last_update,
       date_diff('microsecond', date_trunc('hour', newest), newest) / 1e6 AS delay_seconds
FROM ${stream_hourly_stats} s
JOIN (SELECT max(ts) AS newest FROM user_actions) ON hour_start >= newest - INTERVAL 1 DAY
ORDER BY hour_start DESC, user_id
LIMIT 5
