WITH daily AS (
    SELECT store_nbr || '_' || item_nbr AS unique_id, sale_date, sum(coalesce(units, 0))::BIGINT AS units
    FROM store_units
    GROUP BY ALL
)
SELECT unique_id, sale_date, coalesce(d.units, 0) AS units, d.units IS NULL AS is_filled
FROM (
    SELECT unique_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY unique_id
)
LEFT JOIN daily d USING (unique_id, sale_date)
