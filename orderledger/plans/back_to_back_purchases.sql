-- Purchase lines bought from each line product's supplier for newly imported orders.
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
latest AS (
    SELECT backend_id, order_no, arg_max(order_details, fetched_at) AS details
    FROM shop_order_feed WHERE order_details IS NOT NULL GROUP BY 1, 2
),
bound AS (
    SELECT backend_id, feed_item_id, min(id) AS product_id FROM product
    WHERE backend_id IS NOT NULL AND feed_item_id IS NOT NULL GROUP BY 1, 2
),
ln0 AS (
    SELECT l.backend_id, l.order_no, CAST(x.pos AS INTEGER) AS pos, x.d
    FROM latest l, (SELECT unnest(generate_series(1, len(l.details))) AS pos, unnest(l.details) AS d) x
),
ln AS (
    SELECT ln0.backend_id, ln0.order_no, ln0.pos, d.order_d_no, d.item_id, b.product_id, d.item_name AS name,
           (CASE WHEN trim(d.quantity) <> '' THEN TRY_CAST(trim(d.quantity) AS DECIMAL(20, 4)) END) AS quantity, (CASE WHEN trim(d.teika) <> '' THEN TRY_CAST(trim(d.teika) AS DECIMAL(20, 4)) END) AS price_unit, (CASE WHEN trim(d.shire_price) <> '' THEN TRY_CAST(trim(d.shire_price) AS DECIMAL(20, 4)) END) AS cost,
           bool_or(b.product_id IS NULL) OVER (PARTITION BY ln0.backend_id, ln0.order_no) AS rejected
    FROM ln0 LEFT JOIN bound b ON b.backend_id = ln0.backend_id AND b.feed_item_id = d.item_id
),
sup AS (
    SELECT p.id AS product_id, p.template_id, s.supplier_id
    FROM product p JOIN (
        SELECT backend_id, feed_supplier_id, min(id) AS supplier_id FROM partner
        WHERE backend_id IS NOT NULL AND feed_supplier_id IS NOT NULL GROUP BY 1, 2
    ) s ON s.backend_id = p.backend_id AND s.feed_supplier_id = p.feed_supplier_id
    WHERE p.feed_supplier_id IS NOT NULL AND p.feed_supplier_id <> 0
),
b2b AS (
    SELECT ln.backend_id, ln.order_no, ln.pos, sup.supplier_id, 'P_' || h.order_disp_no AS purchase_name,
           ln.product_id, ln.quantity, ln.cost AS price_unit, (CASE WHEN h.send_text IS NULL OR trim(h.send_text) = '' OR regexp_matches(h.send_text, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(h.send_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(h.send_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END) AS date_planned
    FROM ln
    JOIN tr ON tr.backend_id = ln.backend_id AND tr.order_no = ln.order_no AND tr.transition = 'insert'
    JOIN sup ON sup.product_id = ln.product_id
    JOIN hdr h ON h.backend_id = ln.backend_id AND h.order_no = ln.order_no
    WHERE NOT ln.rejected
)
SELECT * FROM b2b
