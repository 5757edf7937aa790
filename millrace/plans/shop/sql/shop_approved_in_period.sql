SELECT * FROM ${dated_transactions}
WHERE order_status = 'Approved' AND transaction_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-09'
