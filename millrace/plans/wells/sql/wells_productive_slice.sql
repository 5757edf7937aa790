SELECT well_id, row_number() OVER (ORDER BY well_id) - 1 AS row_position, por, prod
FROM wells
WHERE isfinite(por) AND isfinite(prod) AND por > 15 AND prod > 5000
