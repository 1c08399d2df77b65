-- The four order dates of every landed row as UTC, with a flag for unreadable text.
SELECT backend_id, order_no, fetched_at,
       (CASE WHEN regist_date IS NULL OR trim(regist_date) = '' OR regexp_matches(regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS regist_utc, (CASE WHEN update_date IS NULL OR trim(update_date) = '' OR regexp_matches(update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS update_utc,
       (CASE WHEN send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(send_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(send_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS send_utc, (CASE WHEN cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS cancel_utc,
       (NOT (regist_date IS NULL OR trim(regist_date) = '' OR regexp_matches(regist_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN regist_date IS NULL OR trim(regist_date) = '' OR regexp_matches(regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (update_date IS NULL OR trim(update_date) = '' OR regexp_matches(update_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN update_date IS NULL OR trim(update_date) = '' OR regexp_matches(update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(send_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(send_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) OR (NOT (cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$')) AND (CASE WHEN cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NULL) AS bad
FROM shop_order_feed
