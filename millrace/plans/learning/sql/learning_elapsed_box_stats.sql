WITH boxes AS (
    SELECT answered_correctly, quantile_cont(seconds, 0.25) AS q1, median(seconds) AS median_value,
           quantile_cont(seconds, 0.75) AS q3, q3 - q1 AS iqr
    FROM ${answers}
    GROUP BY answered_correctly
)
SELECT answered_correctly::INT AS answered_correctly, count(*) AS answer_count, q1, median_value, q3, iqr,
       min(seconds) FILTER (inside) AS lower_whisker, max(seconds) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, seconds BETWEEN q1 - 1.5 * iqr AND q3 + 1.5 * iqr AS inside FROM ${answers} JOIN boxes USING (answered_correctly)
)
WHERE seconds IS NOT NULL
GROUP BY ALL
