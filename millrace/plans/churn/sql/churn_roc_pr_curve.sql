WITH scored AS (SELECT monthly, label FROM ${labelled_subscribers} WHERE monthly IS NOT NULL),
steps AS (
    SELECT monthly AS threshold, sum(label) AS hits, (sum(sum(label)) OVER w)::BIGINT AS true_positives,
           (sum(sum(1 - label)) OVER w)::BIGINT AS false_positives,
           nullif(sum(sum(label)) OVER (), 0) AS positives, nullif(sum(sum(1 - label)) OVER (), 0) AS negatives
    FROM scored
    GROUP BY monthly
    WINDOW w AS (ORDER BY monthly DESC)
), ranks AS (
    SELECT label, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM scored WINDOW w AS (ORDER BY monthly)
)
SELECT threshold, true_positives, false_positives, true_positives / positives AS tpr, false_positives / negatives AS fpr,
       true_positives / (true_positives + false_positives) AS precision_value,
       ((SELECT sum(label * mid_rank) FROM ranks) - positives * (positives + 1) / 2) / (positives * negatives) AS roc_auc,
       sum(hits * true_positives / (true_positives + false_positives)) OVER () / positives AS average_precision
FROM steps
