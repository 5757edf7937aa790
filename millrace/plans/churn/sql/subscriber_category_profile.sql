WITH counts AS (
    SELECT column_name, text, count(subscriber_id) AS n
    FROM (SELECT subscribers.* FROM range(1) LEFT JOIN subscribers ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (subscriber_id, tenure, monthly_charges))))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (text IS NOT NULL), 0)::BIGINT AS value_count,
       coalesce(max(n) FILTER (text IS NULL), 0) AS null_count, coalesce(max(n) FILTER (text = '?'), 0) AS unknown_count,
       count(text) AS distinct_count, coalesce(max(top), 0) AS top_count,
       coalesce(list(text ORDER BY text) FILTER (text IS NOT NULL AND n = top), []) AS modes, count(text) < 5 AS is_categorical
FROM (SELECT *, max(n) FILTER (text IS NOT NULL) OVER (PARTITION BY column_name) AS top FROM counts)
GROUP BY column_name
