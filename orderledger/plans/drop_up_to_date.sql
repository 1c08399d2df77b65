-- Item rows that still need importing: not bound, or not updated before the last sync.
WITH bound AS (
    SELECT backend_id, feed_item_id AS item_id, min(id) AS product_id FROM product
    WHERE feed_item_id IS NOT NULL AND backend_id IS NOT NULL GROUP BY 1, 2
)
SELECT f.item_id, f.backend_id, f.fetched_at, f.update_date
FROM shop_item_feed f
LEFT JOIN bound b ON b.backend_id = f.backend_id AND b.item_id = f.item_id
LEFT JOIN product p ON p.id = b.product_id
WHERE NOT coalesce((CASE WHEN f.regist_date IS NULL OR trim(f.regist_date) = '' OR regexp_matches(f.regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NOT NULL AND (CASE WHEN f.update_date IS NULL OR trim(f.update_date) = '' OR regexp_matches(f.update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) < p.synced_at, false)
