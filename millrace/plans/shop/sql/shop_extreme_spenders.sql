WITH totals AS ${shop_customer_totals}
SELECT extreme, customer_id, first_name, last_name, total_sum
FROM (SELECT 'min' AS extreme, min(total_sum) AS total_sum FROM totals UNION ALL SELECT 'max', max(total_sum) FROM totals)
JOIN totals USING (total_sum)
JOIN shop_customers USING (customer_id)
