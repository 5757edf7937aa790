SELECT attribute, attribute_value,
       row_number() OVER (PARTITION BY attribute ORDER BY attribute_value) - 1 AS label_code,
       row_number() OVER (PARTITION BY attribute ORDER BY min(transaction_id)) - 1 AS appearance_code
FROM shop_transactions
UNPIVOT (attribute_value FOR attribute IN (brand, product_line, product_class, product_size))
GROUP BY attribute, attribute_value
