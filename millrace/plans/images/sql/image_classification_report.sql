WITH predictions AS (SELECT label, predicted_label FROM ${image_naive_bayes} WHERE family = 'gaussian'),
names AS (SELECT label FROM predictions UNION SELECT predicted_label FROM predictions),
cells AS (
    SELECT a.label, b.label AS given, count(p.label) AS n, sum(count(p.label)) OVER (PARTITION BY b.label) AS all_given
    FROM names a
    CROSS JOIN names b
    LEFT JOIN predictions p ON p.label = a.label AND p.predicted_label = b.label
    GROUP BY a.label, b.label
), lines AS (
    SELECT 'label' AS average_kind, label, sum(n)::BIGINT AS support, list(n ORDER BY given) AS predicted_counts,
           max(n / greatest(all_given, 1)) FILTER (label = given) AS precision_value,
           max(n) FILTER (label = given) / greatest(support, 1) AS recall,
           coalesce(2 * precision_value * recall / nullif(precision_value + recall, 0), 0) AS f1
    FROM cells
    GROUP BY label
)
SELECT * FROM lines
UNION ALL
SELECT 'macro', NULL, sum(support)::BIGINT, NULL, avg(precision_value), avg(recall), avg(f1) FROM lines HAVING count(*) > 0
UNION ALL
SELECT 'micro', NULL, n, NULL, accuracy, accuracy, accuracy
FROM (SELECT count(*) AS n, avg((label = predicted_label)::INT) AS accuracy FROM predictions)
WHERE n > 0
