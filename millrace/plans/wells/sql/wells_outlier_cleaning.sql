WITH measured AS (
    SELECT well_id, 'plain' AS scale_name, perm, CASE WHEN isfinite(perm) THEN perm END AS x FROM wells
    UNION ALL
    SELECT well_id, 'log', perm, CASE WHEN isfinite(perm) AND perm > -1 THEN ln(perm + 1) END FROM wells
), marked AS (
    SELECT *, coalesce(min(x) OVER w < max(x) OVER w AND abs(x - avg(x) OVER w) > 3 * stddev_samp(x) OVER w, false) AS is_outlier
    FROM measured
    WINDOW w AS (PARTITION BY scale_name)
), usual AS (
    SELECT scale_name, first(perm ORDER BY n DESC, perm) AS commonest
    FROM (SELECT scale_name, perm, count(*) AS n FROM marked WHERE x IS NOT NULL AND NOT is_outlier GROUP BY ALL)
    GROUP BY scale_name
)
SELECT well_id, scale_name, perm, is_outlier, CASE WHEN is_outlier THEN commonest ELSE perm END AS perm_replaced
FROM marked
LEFT JOIN usual USING (scale_name)
