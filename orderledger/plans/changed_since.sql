-- Item rows registered or updated, to the second, at or after their shop's cursor minus one day.
SELECT f.item_id, f.backend_id, f.fetched_at, f.regist_date, f.update_date
FROM shop_item_feed f LEFT JOIN shop_backend b ON b.id = f.backend_id
WHERE b.products_fetched_at IS NULL
   OR greatest(date_trunc('second', (CASE WHEN f.regist_date IS NULL OR trim(f.regist_date) = '' OR regexp_matches(f.regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)), date_trunc('second', (CASE WHEN f.update_date IS NULL OR trim(f.update_date) = '' OR regexp_matches(f.update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(f.update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(f.update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)))
      >= b.products_fetched_at - INTERVAL 1 DAY
