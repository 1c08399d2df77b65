-- Sale order header fields of each distinct eligible landed order version.
WITH rows AS (
    SELECT DISTINCT order_no, backend_id, order_disp_no, kessai_id, send_date, cancel_date, regist_date, update_date,
           free_item1, is_teiki_header_flg, coupon_waribiki, order_details
    FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0))
),
routes AS (
    SELECT feed_payment_type AS route, min(id) AS journal_id FROM journal
    WHERE feed_payment_type IN ('credit_card', 'payment_slip') GROUP BY 1
)
SELECT r.backend_id, r.order_no, r.order_disp_no AS name, b.sale_partner_id AS partner_id, j.journal_id,
       (CASE WHEN r.regist_date IS NULL OR trim(r.regist_date) = '' OR regexp_matches(r.regist_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(r.regist_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(r.regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS date_order, (CASE WHEN r.send_date IS NULL OR trim(r.send_date) = '' OR regexp_matches(r.send_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(r.send_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(r.send_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS send_date, (CASE WHEN r.cancel_date IS NULL OR trim(r.cancel_date) = '' OR regexp_matches(r.cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(r.cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(r.cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS cancel_date,
       (CASE WHEN r.update_date IS NULL OR trim(r.update_date) = '' OR regexp_matches(r.update_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(r.update_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(r.update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS update_time, (CASE WHEN r.cancel_date IS NULL OR trim(r.cancel_date) = '' OR regexp_matches(r.cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(r.cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(r.cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) IS NOT NULL AS cancelled,
       (CASE WHEN trim(r.coupon_waribiki) <> '' THEN TRY_CAST(trim(r.coupon_waribiki) AS DECIMAL(20, 4)) END) AS coupon
FROM rows r
LEFT JOIN shop_backend b ON b.id = r.backend_id
LEFT JOIN routes j ON j.route = CASE WHEN r.kessai_id = 61 THEN 'credit_card' ELSE 'payment_slip' END
