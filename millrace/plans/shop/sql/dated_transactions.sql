SELECT * FROM ${typed_transactions} WHERE transaction_date IS NOT NULL
