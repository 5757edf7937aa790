SELECT state_name, transaction_date, count(*) AS transaction_count, sum(list_price - standard_cost) AS gross_income
FROM ${dated_transactions}
JOIN shop_customers USING (customer_id)
WHERE state_name IS NOT NULL AND list_price - standard_cost IS NOT NULL
GROUP BY ALL
