-- Unbound items and the existing product with the same code a new binding would reuse.
WITH latest AS (
    SELECT backend_id, item_id, arg_max_null(item_cd, (fetched_at, item_cd IS NOT NULL, item_cd)) AS item_cd
    FROM shop_item_feed GROUP BY 1, 2
),
unbound AS (
    SELECT * FROM latest l WHERE NOT EXISTS (
        SELECT 1 FROM product p WHERE p.backend_id = l.backend_id AND p.feed_item_id = l.item_id)
),
codes AS (SELECT default_code, min(id) AS id FROM product WHERE default_code IS NOT NULL GROUP BY 1)
SELECT u.backend_id, u.item_id, u.item_cd, c.id AS adopted_product_id
FROM unbound u LEFT JOIN codes c ON c.default_code = u.item_cd
