SELECT unique_id, end_date, history, y_season[1:7] AS y_week, y_season[1:30] AS y_month, y_season
FROM (
    SELECT unique_id, sale_date AS end_date, list(units) OVER (w ROWS 29 PRECEDING) AS history,
           list(units) OVER (w ROWS BETWEEN 1 FOLLOWING AND 90 FOLLOWING) AS y_season,
           sum(units) OVER (PARTITION BY unique_id) AS total
    FROM ${demand_dense_calendar}
    WHERE NOT is_filled
    WINDOW w AS (PARTITION BY unique_id ORDER BY sale_date)
)
WHERE total <> 0 AND len(history) = 30 AND len(y_season) = 90
