WITH known AS (SELECT por FROM wells WHERE isfinite(por)),
fit AS (
    SELECT min(por) AS low, max(por) AS high, median(por) AS centre, avg(abs(por - (SELECT median(por) FROM known))) AS spread
    FROM known
)
SELECT i::INT AS grid_nbr, x, sum(n * exp(-0.5 * ((x - por) / 0.28) ^ 2)) / sum(n) / (0.28 * sqrt(2 * pi())) AS kernel_density,
       centre AS laplace_location, spread AS laplace_scale,
       -ln(2 * nullif(spread, 0)) - abs(x - centre) / spread AS laplace_log_density
FROM (SELECT *, low + i * (high - low) / 999 AS x FROM fit, range(1000) r(i)), (SELECT por, count(*) AS n FROM known GROUP BY por)
GROUP BY i, x, centre, spread
