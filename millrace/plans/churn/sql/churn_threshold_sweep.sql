SELECT i::INT AS step_nbr, 0.99::DOUBLE * i / 999 AS threshold, count(score) AS predicted_count,
       count(*) FILTER (label = 1) AS true_positives, coalesce(avg(label), 0) AS precision_value,
       coalesce(true_positives / nullif(max(positives), 0), 0) AS recall
FROM range(1000) r(i)
LEFT JOIN (
    SELECT monthly / max(monthly) OVER () AS score, label, sum(label) OVER () AS positives
    FROM ${labelled_subscribers}
    WHERE monthly > 0
) ON score > 0.99::DOUBLE * i / 999 + 1e-12
GROUP BY i
