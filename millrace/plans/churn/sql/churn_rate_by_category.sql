SELECT column_name, category_value, count(*) AS subscriber_count, 100 * count(*) FILTER (churn = 'Yes') / count(*) AS churn_percent
FROM subscribers
UNPIVOT (category_value FOR column_name IN (COLUMNS(* EXCLUDE (subscriber_id, tenure, monthly_charges, total_charges, churn))))
GROUP BY ALL
