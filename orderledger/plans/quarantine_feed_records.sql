-- Landed records the sync cannot use, with the first reason that applies.
WITH known AS (
    SELECT backend_id, item_id FROM shop_item_feed
    UNION SELECT backend_id, feed_item_id FROM product WHERE feed_item_id IS NOT NULL
),
unknown AS (
    SELECT DISTINCT d.backend_id, d.order_no, d.fetched_at FROM (
        SELECT backend_id, order_no, fetched_at, unnest(order_details).item_id AS item_id
        FROM shop_order_feed WHERE order_details IS NOT NULL
    ) d LEFT JOIN known k ON k.backend_id = d.backend_id AND k.item_id = d.item_id
    WHERE k.item_id IS NULL
),
orders AS (
    SELECT 'order' AS entity, o.backend_id, CAST(o.order_no AS VARCHAR) AS external_id, o.fetched_at,
           CASE WHEN o.order_details IS NULL THEN 'no_detail'
                WHEN u.order_no IS NOT NULL THEN 'unknown_item'
                WHEN (NOT (o.regist_date IS NULL OR trim(o.regist_date) = '' OR regexp_matches(o.regist_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN o.regist_date IS NULL OR trim(o.regist_date) = '' OR regexp_matches(o.regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(o.regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(o.regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (o.update_date IS NULL OR trim(o.update_date) = '' OR regexp_matches(o.update_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN o.update_date IS NULL OR trim(o.update_date) = '' OR regexp_matches(o.update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(o.update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(o.update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (o.send_date IS NULL OR trim(o.send_date) = '' OR regexp_matches(o.send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN o.send_date IS NULL OR trim(o.send_date) = '' OR regexp_matches(o.send_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(o.send_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(o.send_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (o.cancel_date IS NULL OR trim(o.cancel_date) = '' OR regexp_matches(o.cancel_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN o.cancel_date IS NULL OR trim(o.cancel_date) = '' OR regexp_matches(o.cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(o.cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(o.cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) THEN 'bad_time'
           END AS reason
    FROM shop_order_feed o
    LEFT JOIN unknown u ON u.backend_id = o.backend_id AND u.order_no = o.order_no AND u.fetched_at = o.fetched_at
)
SELECT DISTINCT * FROM (
    SELECT 'supplier' AS entity, backend_id, CAST(torihikisaki_id AS VARCHAR) AS external_id, fetched_at, 'no_code' AS reason
    FROM shop_supplier_feed WHERE torihikisaki_cd IS NULL
    UNION ALL
    SELECT * FROM orders WHERE reason IS NOT NULL
)
