-- Shop minus ledger, per imported order and product, where quantity or amount differ.
WITH shop_lines AS (
    WITH latest AS (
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
    )
    SELECT backend_id, order_no, pos, order_d_no, product_id, name, quantity, price_unit, rejected FROM ln
), transitions AS (
    WITH st AS (
        SELECT backend_id, order_no, min((CASE WHEN cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$') THEN NULL WHEN regexp_matches(cancel_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_strptime(cancel_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) - INTERVAL 9 HOUR END)) AS cancel_date
        FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0)) GROUP BY 1, 2
    ),
    known AS (
        SELECT k.backend_id, k.external_id, k.sale_order_id, s.cancelled FROM (
            SELECT backend_id, external_id, min(id) AS sale_order_id FROM sale_order
            WHERE backend_id IS NOT NULL AND external_id IS NOT NULL GROUP BY 1, 2
        ) k JOIN sale_order s ON s.id = k.sale_order_id
    )
    SELECT st.backend_id, st.order_no, k.sale_order_id,
           CASE WHEN k.sale_order_id IS NULL THEN 'insert' WHEN k.cancelled THEN 'already_cancelled'
                WHEN st.cancel_date IS NOT NULL THEN 'cancel' ELSE 'already_imported' END AS transition,
           st.cancel_date
    FROM st LEFT JOIN known k ON k.backend_id = st.backend_id AND k.external_id = CAST(st.order_no AS VARCHAR)
), orders AS (
    SELECT DISTINCT t.backend_id, t.order_no, t.sale_order_id, b.coupon_product_id
    FROM transitions t JOIN shop_lines l ON l.backend_id = t.backend_id AND l.order_no = t.order_no AND NOT l.rejected
    LEFT JOIN shop_backend b ON b.id = t.backend_id
    WHERE t.transition = 'already_imported'
), both_sides AS (
    SELECT o.backend_id, o.order_no, o.sale_order_id, l.product_id, coalesce(l.quantity, 0) AS quantity, coalesce(l.price_unit, 0) AS price, 1 AS sign
    FROM orders o JOIN shop_lines l ON l.backend_id = o.backend_id AND l.order_no = o.order_no
    UNION ALL
    SELECT o.backend_id, o.order_no, o.sale_order_id, s.l.product_id, coalesce(s.l.quantity, 0), coalesce(s.l.price_unit, 0), -1
    FROM orders o JOIN (SELECT id, unnest(order_line) AS l FROM sale_order) s ON s.id = o.sale_order_id
    WHERE s.l.product_id IS NOT NULL AND s.l.product_id IS DISTINCT FROM o.coupon_product_id
), changes AS (
    SELECT backend_id, order_no, sale_order_id, product_id, CAST(sum(sign * quantity) AS DECIMAL(38, 4)) AS qty_change,
           CAST(sum(sign * CAST(quantity AS DECIMAL(16, 4)) * CAST(price AS DECIMAL(18, 4))) AS DECIMAL(38, 4)) AS amount_change
    FROM both_sides GROUP BY ALL
)
SELECT * FROM changes WHERE qty_change <> 0 OR amount_change <> 0
