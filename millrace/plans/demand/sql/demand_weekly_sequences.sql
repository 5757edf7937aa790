WITH framed AS (
    SELECT unique_id, sale_date AS end_date, list(units) OVER (w ROWS 59 PRECEDING) AS history,
           list(units) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS week,
           sum(units) OVER (PARTITION BY unique_id) AS total
    FROM ${demand_dense_calendar}
    WINDOW w AS (PARTITION BY unique_id ORDER BY sale_date)
), windows AS (
    SELECT unique_id, end_date, history, list_sum(week)::BIGINT AS y,
           CASE WHEN end_date >= max(end_date) OVER () - 14 THEN 'test'
                WHEN end_date >= max(end_date) OVER () - 44 THEN 'val'
                ELSE 'train' END AS split_name
    FROM framed
    WHERE total <> 0 AND len(history) = 60 AND len(week) = 7
)
SELECT * EXCLUDE (low, high), coalesce((y - low) / greatest(high - low, 1), 0) AS y_scaled
FROM (
    SELECT *, min(y) FILTER (split_name = 'train') OVER w AS low, max(y) FILTER (split_name = 'train') OVER w AS high
    FROM windows
    WINDOW w AS (PARTITION BY unique_id)
)
