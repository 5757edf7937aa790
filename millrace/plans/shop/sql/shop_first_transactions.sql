SELECT * FROM ${dated_transactions}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) = 1
