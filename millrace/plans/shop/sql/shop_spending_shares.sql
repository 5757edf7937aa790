SELECT transaction_id, customer_id, list_price,
       sum(list_price) OVER customer AS customer_total,
       count(*) OVER customer AS customer_count,
       list_price / nullif(customer_total, 0) AS spending_share
FROM shop_transactions
WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
