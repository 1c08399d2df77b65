-- New cursor per shop and entity: the latest poll time seen, never moving back.
WITH polls AS (
    SELECT backend_id, 'products' AS entity, max(fetched_at) AS polled FROM shop_item_feed GROUP BY 1
    UNION ALL
    SELECT backend_id, 'orders', max(fetched_at) FROM shop_order_feed GROUP BY 1
),
stored AS (
    SELECT id AS backend_id, 'products' AS entity, products_fetched_at AS stored FROM shop_backend
    UNION ALL
    SELECT id, 'orders', orders_fetched_at FROM shop_backend
)
SELECT s.backend_id, s.entity, greatest(s.stored, CAST(timezone('UTC', p.polled) AS TIMESTAMP)) AS last_fetch
FROM stored s LEFT JOIN polls p ON p.backend_id = s.backend_id AND p.entity = s.entity
