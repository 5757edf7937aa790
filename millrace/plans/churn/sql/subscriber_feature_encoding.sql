WITH kept AS (
    SELECT * FROM ${labelled_subscribers}
    WHERE list_count(categories) = 16 AND NOT list_contains(categories, '?') AND tenure + monthly + total IS NOT NULL
), coded AS (
    SELECT subscriber_id, i, (dense_rank() OVER (PARTITION BY i ORDER BY categories[i]) - 1)::INT AS code,
           count(DISTINCT categories[i]) OVER (PARTITION BY i) AS width
    FROM kept, range(1, 17) r(i)
)
SELECT subscriber_id, label_codes, one_hot,
       coalesce((tenure - avg(tenure) OVER ()) / nullif(stddev_pop(tenure) OVER (), 0), 0) AS tenure_z,
       coalesce((monthly - avg(monthly) OVER ()) / nullif(stddev_pop(monthly) OVER (), 0), 0) AS monthly_z,
       coalesce((total - avg(total) OVER ()) / nullif(stddev_pop(total) OVER (), 0), 0) AS total_z
FROM kept
JOIN (
    SELECT subscriber_id, list(code ORDER BY i) AS label_codes,
           flatten(list([(slot = code)::INT FOR slot IN range(width)] ORDER BY i)) AS one_hot
    FROM coded
    GROUP BY subscriber_id
) USING (subscriber_id)
