WITH counts AS (
    SELECT customer_id, product_id, count(*) AS n FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, sum(a.n * b.n)::BIGINT AS weight
FROM counts a
JOIN counts b USING (customer_id)
GROUP BY ALL
