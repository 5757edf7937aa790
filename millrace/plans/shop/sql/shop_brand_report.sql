SELECT brand, coalesce(bool_or(standard_cost > 1500), false) AS has_costly_product,
       coalesce(bool_or(job_industry_category = 'Financial Services'), false) AS bought_by_finance,
       count(*) FILTER (job_industry_category = 'IT' AND order_status = 'Approved' AND online_order = 'True') AS it_online_orders
FROM shop_transactions
LEFT JOIN shop_customers USING (customer_id)
GROUP BY brand
