-- Coupon line of each newly imported order whose coupon is above zero, net of the coupon product's tax.
WITH st AS (
    SELECT backend_id, order_no, min((CASE WHEN cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)) AS cancel_date
    FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0)) GROUP BY 1, 2
),
known AS (
    SELECT k.backend_id, k.external_id, k.sale_order_id, s.cancelled FROM (
        SELECT backend_id, external_id, min(id) AS sale_order_id FROM sale_order
        WHERE backend_id IS NOT NULL AND external_id IS NOT NULL GROUP BY 1, 2
    ) k JOIN sale_order s ON s.id = k.sale_order_id
),
tr AS (
    SELECT st.backend_id, st.order_no, k.sale_order_id, st.cancel_date,
           CASE WHEN k.sale_order_id IS NULL THEN 'insert' WHEN k.cancelled THEN 'already_cancelled'
                WHEN st.cancel_date IS NOT NULL THEN 'cancel' ELSE 'already_imported' END AS transition
    FROM st LEFT JOIN known k ON k.backend_id = st.backend_id AND k.external_id = CAST(st.order_no AS VARCHAR)
),
hdr AS (
    SELECT backend_id, order_no,
           arg_max_null(order_disp_no, (fetched_at, coupon_waribiki IS NOT NULL, coupon_waribiki, order_disp_no IS NOT NULL, order_disp_no, send_date IS NOT NULL, send_date)) AS order_disp_no,
           arg_max_null(send_date, (fetched_at, coupon_waribiki IS NOT NULL, coupon_waribiki, order_disp_no IS NOT NULL, order_disp_no, send_date IS NOT NULL, send_date)) AS send_text,
           arg_max_null(coupon_waribiki, (fetched_at, coupon_waribiki IS NOT NULL, coupon_waribiki, order_disp_no IS NOT NULL, order_disp_no, send_date IS NOT NULL, send_date)) AS coupon_text
    FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0)) GROUP BY 1, 2
),
cp AS (
    SELECT h.backend_id, h.order_no, b.coupon_product_id AS product_id, CAST(1 AS DECIMAL(20, 4)) AS quantity,
           CAST(-round((CASE WHEN trim(h.coupon_text) <> '' THEN TRY_CAST(trim(h.coupon_text) AS DECIMAL(20, 4)) END) / (1 + coalesce(list_sum(list_transform(p.tax_percents, lambda x: coalesce(x, 0))), 0) / 100), 4)
                AS DECIMAL(20, 4)) AS price_unit
    FROM hdr h
    JOIN tr ON tr.backend_id = h.backend_id AND tr.order_no = h.order_no AND tr.transition = 'insert'
    JOIN shop_backend b ON b.id = h.backend_id
    LEFT JOIN product p ON p.id = b.coupon_product_id
    WHERE (CASE WHEN trim(h.coupon_text) <> '' THEN TRY_CAST(trim(h.coupon_text) AS DECIMAL(20, 4)) END) > 0
)
SELECT * FROM cp
