SELECT column_name, count(v) AS value_count, count(well_id) - count(v) AS missing_count, sum(v) AS total,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
       CASE WHEN min(abs(v)) > 0 THEN sum(ln(nullif(abs(v), 0))) END AS log_product
FROM (
    SELECT well_id, ['por', 'perm', 'ai', 'brittle', 'toc', 'vr', 'prod'][i] AS column_name,
           [por, perm, ai, brittle, toc, vr, prod][i] AS raw, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM range(1, 8) r(i)
    LEFT JOIN wells ON true
)
GROUP BY column_name
