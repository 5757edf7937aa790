WITH pauses AS (
    SELECT customer_id, date_diff('day', lag(transaction_date) OVER w, transaction_date)::INT AS days
    FROM ${dated_transactions}
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date)
)
SELECT DISTINCT customer_id, first_name, last_name, job_title, days AS max_interval_in_days
FROM pauses
JOIN shop_customers USING (customer_id)
WHERE days = (SELECT max(days) FROM pauses)
