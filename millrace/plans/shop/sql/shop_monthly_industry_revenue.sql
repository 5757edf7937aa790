SELECT month(transaction_date)::INT AS transaction_month, job_industry_category,
       sum(list_price)::DECIMAL(20, 2) AS total_transaction
FROM ${dated_transactions}
JOIN shop_customers USING (customer_id)
GROUP BY ALL
