-- Latest known state of every shop item after all item polls are streamed.
SELECT backend_id, item_id,
       arg_max_null(item_cd, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS item_cd,
       arg_max_null(item_name, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS item_name,
       arg_max_null(teika, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS teika,
       arg_max_null(shire_price, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS shire_price,
       arg_max_null(torihikisaki_id, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS torihikisaki_id,
       arg_max_null(update_date, (fetched_at, update_date IS NOT NULL, update_date, teika IS NOT NULL, teika, item_cd IS NOT NULL, item_cd, item_name IS NOT NULL, item_name, shire_price IS NOT NULL, shire_price, torihikisaki_id IS NOT NULL, torihikisaki_id, regist_date IS NOT NULL, regist_date)) AS update_date,
       max(fetched_at) AS fetched_at
FROM shop_item_feed GROUP BY 1, 2
