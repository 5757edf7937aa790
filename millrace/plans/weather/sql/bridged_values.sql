WITH gaps AS (
    SELECT station_nbr, obs_date, unnest(['tmax', 'tmin', 'tavg', 'daylight']) AS measure,
           nullif(unnest([tmax, tmin, tavg, coalesce(sunset, 0) - coalesce(sunrise, 0)]), 0) AS amount, step
    FROM (SELECT *, row_number() OVER (PARTITION BY station_nbr ORDER BY obs_date) AS step FROM ${readings})
), known AS (SELECT * FROM gaps WHERE amount IS NOT NULL),
filled AS (
    SELECT g.station_nbr, g.obs_date, g.measure,
           coalesce(g.amount, a.amount + (b.amount - a.amount) * (g.step - a.step) / (b.step - a.step), a.amount, b.amount) AS amount
    FROM gaps g
    ASOF LEFT JOIN known a ON a.station_nbr = g.station_nbr AND a.measure = g.measure AND g.step > a.step
    ASOF LEFT JOIN known b ON b.station_nbr = g.station_nbr AND b.measure = g.measure AND g.step < b.step
)
SELECT station_nbr, obs_date, max(amount) FILTER (measure = 'tmax') AS tmax, max(amount) FILTER (measure = 'tmin') AS tmin,
       max(amount) FILTER (measure = 'tavg') AS tavg, max(amount) FILTER (measure = 'daylight') AS daylight
FROM filled
GROUP BY ALL
