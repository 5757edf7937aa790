WITH sides AS (
    SELECT DISTINCT i, threshold, count(*) OVER below / count(*) OVER whole AS left_share, avg(label) OVER whole AS p,
           avg(label) OVER below AS p_left,
           coalesce((sum(label) OVER whole - sum(label) OVER below) / nullif(count(*) OVER whole - count(*) OVER below, 0), 0) AS p_right
    FROM (
        SELECT i, [tenure, monthly, total][i] AS threshold, label
        FROM ${labelled_subscribers}, range(1, 4) r(i)
        WHERE tenure + monthly + total IS NOT NULL
    )
    WINDOW whole AS (PARTITION BY i), below AS (PARTITION BY i ORDER BY threshold)
), candidates AS (
    SELECT criterion, i, threshold, impurity[1] - left_share * impurity[2] - (1 - left_share) * impurity[3] AS gain,
           impurity[1] AS parent_impurity
    FROM (
        SELECT *, [CASE WHEN s IN (0, 1) THEN 0
                        WHEN criterion = 'gini' THEN 1 - s * s - (1 - s) * (1 - s)
                        ELSE -s * log2(s) - (1 - s) * log2(1 - s) END FOR s IN [p, p_left, p_right]] AS impurity
        FROM sides, (SELECT unnest(['entropy', 'gini']) AS criterion)
    )
    QUALIFY gain >= max(gain) OVER (PARTITION BY criterion, i) - 1e-12
), winners AS (
    SELECT *, max(gain) OVER (PARTITION BY criterion) AS top FROM candidates
    QUALIFY row_number() OVER (PARTITION BY criterion, i ORDER BY threshold) = 1
)
SELECT criterion, ['tenure', 'monthly_charges', 'total_charges'][i] AS feature, threshold, gain, parent_impurity,
       i = min(i) FILTER (gain >= top - 1e-12) OVER (PARTITION BY criterion) AS is_best
FROM winners
