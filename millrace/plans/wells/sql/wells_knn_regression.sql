WITH scaled AS (
    SELECT well_id, prod,
           COLUMNS(['por', 'ai', 'brittle', 'vr']) / coalesce(
               nullif(stddev_pop(COLUMNS(['por', 'ai', 'brittle', 'vr'])) FILTER (well_id % 5 <> 0) OVER (), 0), 1)
    FROM ${complete_wells}
), nearest AS (
    SELECT t.prod AS actual,
           min({'squared': (t.por - n.por) ^ 2 + (t.ai - n.ai) ^ 2 + (t.brittle - n.brittle) ^ 2 + (t.vr - n.vr) ^ 2,
                'id': n.well_id, 'prod': n.prod}, 19) AS wells
    FROM scaled t, scaled n
    WHERE t.well_id % 5 = 0 AND n.well_id % 5 <> 0
    GROUP BY t.well_id, t.prod
), errors AS (
    SELECT k::INT AS k, count(*) AS test_count, avg((list_avg([well.prod FOR well IN wells[1:k]]) - actual) ^ 2) AS mse
    FROM nearest, range(1, 20) r(k)
    GROUP BY k
)
SELECT *, row_number() OVER (ORDER BY mse, k) = 1 AS is_best FROM errors
