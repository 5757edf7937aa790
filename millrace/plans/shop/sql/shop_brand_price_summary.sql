SELECT brand, count(*) AS transaction_count, sum(list_price) AS revenue,
       exp(avg(ln(CASE WHEN price > 0 THEN price END))) AS geometric_mean, avg(price) AS mean_price,
       stddev_samp(price) AS std_price, quantile_cont(price, 0.25) AS q1, median(price) AS median_value,
       quantile_cont(price, 0.75) AS q3, q3 - q1 AS iqr
FROM (SELECT *, list_price::DOUBLE AS price FROM shop_transactions)
WHERE brand IS NOT NULL AND price IS NOT NULL
GROUP BY brand
