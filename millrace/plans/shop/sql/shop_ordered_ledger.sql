SELECT transaction_id, row_number() OVER (ORDER BY transaction_date, transaction_id) - 1 AS row_position,
       transaction_date, CASE online_order WHEN 'True' THEN 'online' ELSE 'offline' END AS channel, customer_id, list_price
FROM (SELECT DISTINCT * FROM ${dated_transactions} WHERE online_order IN ('True', 'False'))
