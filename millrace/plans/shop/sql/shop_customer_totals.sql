SELECT customer_id, sum(list_price)::DECIMAL(20, 2) AS total_sum, max(list_price) AS max_price,
       min(list_price) AS min_price, count(*) AS transaction_count,
       row_number() OVER (ORDER BY sum(list_price) DESC NULLS FIRST, count(*) DESC, customer_id NULLS LAST) AS sort_position
FROM shop_transactions
GROUP BY customer_id
