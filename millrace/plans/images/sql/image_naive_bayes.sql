WITH cells AS (SELECT file_path, split_name, label, unnest(range(144)) AS i, unnest(pixels)::DOUBLE AS p FROM ${labelled_tiles}),
fitted AS (
    SELECT label, i, count(*) / sum(count(*)) OVER (PARTITION BY i) AS prior, avg(p) AS mean,
           coalesce(nullif(stddev_pop(p), 0), 1) AS deviation, middle, coalesce(nullif(avg(abs(p - middle)), 0), 1) AS scale
    FROM (SELECT *, median(p) OVER (PARTITION BY label, i) AS middle FROM cells WHERE split_name = 'train')
    GROUP BY label, i, middle
), scores AS (
    SELECT c.file_path, family, c.label, f.label AS candidate,
           ln(max(prior)) - sum(CASE family
               WHEN 'gaussian' THEN ln(deviation * sqrt(2 * pi())) + ((p - mean) / deviation) ^ 2 / 2
               ELSE ln(2 * scale) + abs(p - middle) / scale END) AS score
    FROM cells c
    JOIN fitted f USING (i)
    CROSS JOIN (SELECT unnest(['gaussian', 'laplace']) AS family)
    WHERE c.split_name = 'test'
    GROUP BY ALL
)
SELECT file_path, family, label, first(candidate ORDER BY score DESC, candidate) AS predicted_label, max(score) AS log_score,
       1 / sum(exp(score - top)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY file_path, family) AS top FROM scores)
GROUP BY ALL
