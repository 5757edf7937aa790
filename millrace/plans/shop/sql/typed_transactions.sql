SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_date, '\d\d\.\d\d\.\d{4}') AND NOT ends_with(transaction_date, '0000')
         THEN try_strptime(transaction_date, '%d.%m.%Y')::DATE END AS transaction_date
)
FROM shop_transactions
