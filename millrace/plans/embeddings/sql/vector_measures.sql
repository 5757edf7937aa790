WITH elements AS (
    SELECT vec_id, label, len(embedding) AS length, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), measures AS (
    SELECT vec_id, sum(abs(x)) AS l1_norm, sqrt(sum(x * x)) AS l2_norm, cbrt(sum(abs(x) ^ 3)) AS l3_norm,
           sum(x * c) AS dot_product, 1 - sum(x * c) / nullif(sqrt(sum(x * x)) * sqrt(sum(c * c)), 0) AS cosine_distance,
           sqrt(sum((x - c) ^ 2)) AS euclidean, sum(abs(x - c)) AS manhattan, list(x - c ORDER BY i) AS difference
    FROM (SELECT *, avg(x) OVER (PARTITION BY label, length, i) AS c FROM elements)
    GROUP BY vec_id
)
SELECT * FROM (SELECT vec_id FROM embeddings) LEFT JOIN measures USING (vec_id)
