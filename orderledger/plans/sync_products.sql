-- Incremental product decisions since each shop's product cursor.
WITH changed AS (
    SELECT f.* FROM shop_item_feed f LEFT JOIN shop_backend b ON b.id = f.backend_id
    WHERE b.products_fetched_at IS NULL
       OR greatest(date_trunc('second', (CASE WHEN f.regist_date IS NULL OR trim(f.regist_date) = '' OR regexp_matches(f.regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)), date_trunc('second', (CASE WHEN f.update_date IS NULL OR trim(f.update_date) = '' OR regexp_matches(f.update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)))
          >= b.products_fetched_at - INTERVAL 1 DAY
),
latest AS (
    SELECT backend_id, item_id,
           arg_max_null(teika, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS teika, arg_max_null(shire_price, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS shire_price,
           arg_max_null(item_cd, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS item_cd, arg_max_null(torihikisaki_id, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS torihikisaki_id,
           arg_max_null(regist_date, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS regist_date, arg_max_null(update_date, (fetched_at, teika IS NOT NULL, teika, update_date IS NOT NULL, update_date, regist_date IS NOT NULL, regist_date, shire_price IS NOT NULL, shire_price, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, torihikisaki_id IS NOT NULL, torihikisaki_id)) AS update_date
    FROM changed GROUP BY 1, 2
),
bound AS (
    SELECT b.backend_id, b.item_id, b.product_id, p.synced_at FROM (
        SELECT backend_id, feed_item_id AS item_id, min(id) AS product_id FROM product
        WHERE backend_id IS NOT NULL AND feed_item_id IS NOT NULL GROUP BY 1, 2
    ) b JOIN product p ON p.id = b.product_id
),
codes AS (SELECT default_code, min(id) AS adopted FROM product WHERE default_code IS NOT NULL GROUP BY 1),
sup AS (SELECT DISTINCT backend_id, feed_supplier_id FROM partner WHERE backend_id IS NOT NULL AND feed_supplier_id IS NOT NULL),
d AS (
    SELECT l.*, b.product_id, b.synced_at, c.adopted, s.feed_supplier_id IS NOT NULL AS has_supplier,
           (CASE WHEN trim(l.teika) <> '' THEN TRY_CAST(trim(l.teika) AS DECIMAL(20, 4)) END) AS list_price, (CASE WHEN trim(l.shire_price) <> '' THEN TRY_CAST(trim(l.shire_price) AS DECIMAL(20, 4)) END) AS cost
    FROM latest l
    LEFT JOIN bound b ON b.backend_id = l.backend_id AND b.item_id = l.item_id
    LEFT JOIN codes c ON c.default_code = l.item_cd
    LEFT JOIN sup s ON s.backend_id = l.backend_id AND s.feed_supplier_id = l.torihikisaki_id
)
SELECT backend_id, item_id,
       CASE WHEN list_price IS NULL OR cost IS NULL THEN 'reject'
            WHEN product_id IS NOT NULL AND (CASE WHEN regist_date IS NULL OR trim(regist_date) = '' OR regexp_matches(regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NOT NULL AND (CASE WHEN update_date IS NULL OR trim(update_date) = '' OR regexp_matches(update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) < synced_at THEN 'skip'
            WHEN product_id IS NOT NULL THEN 'update'
            WHEN adopted IS NOT NULL THEN 'adopt' ELSE 'insert' END AS action,
       coalesce(product_id, adopted) AS product_id,
       CASE WHEN list_price IS NOT NULL AND cost IS NOT NULL THEN list_price END AS list_price,
       CASE WHEN list_price IS NOT NULL AND cost IS NOT NULL THEN cost END AS cost,
       coalesce(torihikisaki_id, 0) <> 0 AND NOT has_supplier AS supplier_missing
FROM d
