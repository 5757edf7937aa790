WITH measures AS (
    SELECT unnest(['tmax', 'tmin', 'tavg', 'depart', 'dewpoint', 'wetbulb', 'heat', 'cool', 'snowfall', 'preciptotal',
                   'stnpressure', 'sealevel', 'resultspeed', 'resultdir', 'avgspeed']) AS measure
), known AS (
    UNPIVOT ${readings} ON COLUMNS(* EXCLUDE (station_nbr, obs_date)) INTO NAME measure VALUE amount
), pairs AS (
    SELECT a.measure AS feature_a, b.measure AS feature_b, count(*) AS n, covar_samp(a.amount, b.amount) AS covariance,
           CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) THEN corr(a.amount, b.amount) END AS r
    FROM known a
    JOIN known b ON a.station_nbr = b.station_nbr AND a.obs_date = b.obs_date AND a.measure < b.measure
    GROUP BY ALL
)
SELECT a.measure AS feature_a, b.measure AS feature_b, coalesce(n, 0) AS pair_count, covariance, r AS correlation,
       coalesce(abs(r) > 0.9, false) AS redundant
FROM measures a
JOIN measures b ON a.measure < b.measure
LEFT JOIN pairs p ON p.feature_a = a.measure AND p.feature_b = b.measure
