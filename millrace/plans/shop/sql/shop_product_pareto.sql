SELECT product_id, list_price, revenue, row_number() OVER w AS revenue_rank,
       sum(revenue) OVER w / nullif(sum(revenue) OVER (), 0) AS cumulative_share, row_number() OVER w <= 10 AS in_top_ten
FROM (
    SELECT product_id, list_price, sum(list_price)::DECIMAL(20, 2) AS revenue
    FROM shop_transactions
    WHERE product_id IS NOT NULL AND list_price IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (ORDER BY revenue DESC, product_id, list_price)
