WITH checked AS (
    SELECT DISTINCT t.*,
           CASE WHEN transaction_date IS NULL THEN 'bad_date'
                WHEN product_id IS NULL OR list_price IS NULL OR brand IS NULL THEN 'bad_product'
                WHEN c.first_name IS NULL OR c.last_name IS NULL THEN 'no_customer'
                ELSE 'loaded' END AS load_status
    FROM ${typed_transactions} t
    LEFT JOIN shop_customers c USING (customer_id)
)
SELECT transaction_id, load_status, 'id_' || product_id || '_list_price_' || list_price AS custom_product_id,
       product_id, customer_id, transaction_date, online_order, order_status,
       first(brand) OVER w AS brand, first(product_line) OVER w AS product_line,
       first(product_class) OVER w AS product_class, first(product_size) OVER w AS product_size,
       list_price, first(standard_cost) OVER w AS standard_cost
FROM checked
WHERE load_status = 'loaded'
WINDOW w AS (PARTITION BY product_id, list_price ORDER BY transaction_id)
UNION ALL BY NAME
SELECT transaction_id, load_status FROM checked WHERE load_status <> 'loaded'
