SELECT gender, ((2017 - year(try_cast(dob AS DATE))) // 5 * 5)::INT AS age_band, count(*) AS transaction_count,
       min(list_price) AS min_price, max(list_price) AS max_price, median(list_price::DOUBLE) AS median_price,
       avg(list_price) FILTER (wealth_segment = 'Basic') AS basic_mean,
       avg(list_price) FILTER (wealth_segment = 'Comfort') AS comfort_mean,
       avg(list_price) FILTER (wealth_segment = 'Premium') AS premium_mean,
       abs(median(list_price::DOUBLE) FILTER (wealth_segment = 'Basic') - premium_mean) AS segment_gap
FROM shop_transactions
JOIN shop_customers USING (customer_id)
WHERE list_price IS NOT NULL AND gender IS NOT NULL AND regexp_full_match(dob, '\d{4}-\d\d-\d\d')
  AND year(try_cast(dob AS DATE)) BETWEEN 1 AND 2017
GROUP BY gender, age_band
