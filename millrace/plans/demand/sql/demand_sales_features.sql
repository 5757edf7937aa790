WITH selling AS (
    SELECT *, avg(units) OVER w AS avg_daily_sales_item
    FROM (SELECT * REPLACE (coalesce(units, 0) AS units) FROM store_units)
    WINDOW w AS (PARTITION BY store_nbr, item_nbr)
    QUALIFY sum(units) OVER w <> 0
)
SELECT * EXCLUDE (of_store, of_item), dense_rank() OVER (ORDER BY of_store DESC)::INT AS store_sales_rank,
       dense_rank() OVER (ORDER BY of_item DESC)::INT AS item_sales_rank
FROM (
    SELECT *, sum(units) OVER (PARTITION BY store_nbr) AS of_store, sum(units) OVER (PARTITION BY item_nbr) AS of_item
    FROM selling
)
