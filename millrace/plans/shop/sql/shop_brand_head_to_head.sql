WITH sales AS (SELECT customer_id, brand FROM shop_transactions WHERE customer_id IS NOT NULL AND brand <> ''),
counts AS (
    SELECT c.customer_id, b.brand, count(s.brand) AS n
    FROM (SELECT DISTINCT customer_id FROM sales) c
    CROSS JOIN (SELECT DISTINCT brand FROM sales) b
    LEFT JOIN sales s ON s.customer_id = c.customer_id AND s.brand = b.brand
    GROUP BY ALL
), scores AS (
    SELECT a.brand, b.brand AS opponent, sum(sign(a.n - b.n))::BIGINT AS score
    FROM counts a
    JOIN counts b ON a.customer_id = b.customer_id AND a.brand <> b.brand
    GROUP BY ALL
)
SELECT *, wins = max(wins) OVER () AS is_winner
FROM (SELECT *, (count(*) FILTER (score > 0) OVER (PARTITION BY brand))::INT AS wins FROM scores)
