-- Product fields of each distinct landed item row.
SELECT backend_id, item_id, item_name AS name, item_cd AS default_code,
       CASE WHEN trim(teika) <> '' THEN TRY_CAST(trim(teika) AS DECIMAL(20, 4)) END AS list_price,
       CASE WHEN trim(shire_price) <> '' THEN TRY_CAST(trim(shire_price) AS DECIMAL(20, 4)) END AS cost,
       CASE WHEN torihikisaki_id <> 0 THEN torihikisaki_id END AS supplier_ext,
       CAST((CASE WHEN regist_date IS NULL OR trim(regist_date) = '' OR regexp_matches(regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS DATE) AS created_on, CAST((CASE WHEN update_date IS NULL OR trim(update_date) = '' OR regexp_matches(update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS DATE) AS updated_on,
       'delivery' AS invoice_policy
FROM (SELECT DISTINCT item_id, item_cd, item_name, teika, shire_price, torihikisaki_id, regist_date, update_date, backend_id
      FROM shop_item_feed)
