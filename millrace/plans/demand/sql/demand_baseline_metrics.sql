WITH windows AS ${demand_weekly_sequences},
forecasts AS (
    SELECT 'last_week' AS baseline, split_name, y, list_sum(history[53:59])::DOUBLE AS p FROM windows
    UNION ALL
    SELECT 'train_mean', split_name, y, coalesce(avg(y) FILTER (split_name = 'train') OVER (PARTITION BY unique_id), 0)
    FROM windows
)
SELECT baseline, split_name, count(*) AS window_count, avg((p - y) ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(p - y)) AS mae,
       100 * avg(abs(p - y) / nullif(abs(y), 0)) AS mape,
       100 * avg(coalesce(2 * abs(p - y) / nullif(abs(y) + abs(p), 0), 0)) AS smape,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2
FROM forecasts
GROUP BY baseline, split_name
