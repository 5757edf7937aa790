WITH known AS (
    SELECT *, CASE WHEN ts > newest - INTERVAL 24 HOUR OR next_ts <= newest - INTERVAL 12 HOUR THEN seconds END AS seen
    FROM (SELECT *, max(ts) OVER () AS newest FROM ${full_mart})
    WHERE ts > newest - INTERVAL 36 HOUR
)
SELECT user_id, ts, action_type, content, seen AS response_time_seconds, language_code, country, first_seen,
       coalesce(seen < 5, false) AS is_successful
FROM known
