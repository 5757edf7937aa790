SELECT brand, product_line, count(list_price) FILTER (online_order = 'True') AS online_count,
       avg(list_price) FILTER (online_order = 'True') AS online_mean,
       count(list_price) FILTER (online_order = 'False') AS offline_count,
       avg(list_price) FILTER (online_order = 'False') AS offline_mean, online_mean - offline_mean AS price_gap
FROM shop_transactions
GROUP BY brand, product_line
HAVING online_count > 0 AND offline_count > 0
