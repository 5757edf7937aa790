WITH weeks AS (
    SELECT state_name, week(transaction_date)::INT AS iso_week, count(*) AS transaction_count,
           sum(list_price - standard_cost)::DECIMAL(21, 2) AS gross_income, sum(list_price) AS paid
    FROM ${dated_transactions}
    JOIN shop_customers USING (customer_id)
    WHERE state_name IS NOT NULL AND list_price IS NOT NULL AND standard_cost IS NOT NULL
    GROUP BY ALL
)
SELECT state_name, iso_week, transaction_count, gross_income, paid / transaction_count AS mean_price,
       gross_income = max(gross_income) OVER () AS is_peak,
       NOT EXISTS (
           FROM weeks o WHERE o.iso_week = w.iso_week AND o.paid * w.transaction_count < w.paid * o.transaction_count
       ) AS is_lowest_mean
FROM weeks w
