WITH candidates AS (
    SELECT DISTINCT i, threshold, count(*) OVER below AS left_count,
           (count(*) OVER below * var_pop(prod) OVER below + coalesce(count(*) OVER above * var_pop(prod) OVER above, 0))
               / count(*) OVER (PARTITION BY i) AS split_error
    FROM (SELECT i, [por, perm, ai, brittle, toc, vr][i] AS threshold, prod FROM ${complete_wells}, range(1, 7) r(i))
    WINDOW below AS (PARTITION BY i ORDER BY threshold),
           above AS (PARTITION BY i ORDER BY threshold DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), winners AS (
    SELECT * FROM (SELECT * FROM candidates QUALIFY split_error <= min(split_error) OVER (PARTITION BY i) * (1 + 1e-12))
    QUALIFY row_number() OVER (PARTITION BY i ORDER BY threshold) = 1
)
SELECT ['por', 'perm', 'ai', 'brittle', 'toc', 'vr'][i] AS feature, threshold, split_error, left_count,
       i = (SELECT min(i) FROM winners WHERE split_error <= (SELECT min(split_error) FROM winners) * (1 + 1e-12)) AS is_best
FROM winners
