WITH sales AS (SELECT * FROM ${typed_transactions} JOIN shop_customers USING (customer_id))
(
    SELECT DISTINCT 'online_brands' AS selection, customer_id, first_name, last_name
    FROM sales
    WHERE online_order = 'True' AND brand IN ('Korvane Cycles', 'Teluma Cycles', 'Brisko Wheels')
    ORDER BY customer_id
    LIMIT 10
)
UNION
SELECT 'top_cost_it', customer_id, first_name, last_name
FROM sales
WHERE job_industry_category = 'IT' AND standard_cost = (SELECT max(standard_cost) FROM shop_transactions)
UNION
SELECT 'active_in_period', customer_id, first_name, last_name
FROM sales
WHERE job_industry_category IN ('IT', 'Health') AND order_status = 'Approved'
  AND transaction_date BETWEEN DATE '2017-07-07' AND DATE '2017-07-17'
