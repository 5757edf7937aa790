WITH channels AS (
    SELECT customer_id,
           coalesce(list(DISTINCT brand) FILTER (online_order = 'True' AND brand <> ''), []) AS online,
           coalesce(list(DISTINCT brand) FILTER (online_order = 'False' AND brand <> ''), []) AS offline
    FROM shop_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING bool_or(online_order = 'True') AND bool_or(online_order = 'False')
)
SELECT customer_id, list_sort(list_distinct(online || offline)) AS all_brands,
       list_sort(list_intersect(online, offline)) AS shared_brands,
       list_sort([brand FOR brand IN online IF NOT list_contains(offline, brand)]) AS online_only_brands
FROM channels
