-- Supplier prices to add for accepted order lines whose (supplier, template, cost) is not yet recorded.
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
),
sup AS (
    SELECT p.id AS product_id, p.template_id, s.supplier_id
    FROM product p JOIN (
        SELECT backend_id, feed_supplier_id, min(id) AS supplier_id FROM partner
        WHERE backend_id IS NOT NULL AND feed_supplier_id IS NOT NULL GROUP BY 1, 2
    ) s ON s.backend_id = p.backend_id AND s.feed_supplier_id = p.feed_supplier_id
    WHERE p.feed_supplier_id IS NOT NULL AND p.feed_supplier_id <> 0
),
cand AS (
    SELECT DISTINCT sup.supplier_id, sup.template_id, ln.cost AS price
    FROM ln JOIN sup ON sup.product_id = ln.product_id WHERE NOT ln.rejected
),
existing AS (
    SELECT DISTINCT x.s.supplier_id, p.template_id, x.s.price
    FROM product p, (SELECT unnest(p.seller_ids) AS s) x
)
SELECT supplier_id, template_id, price, CAST(NULL AS VARCHAR) AS product_code FROM cand
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.supplier_id = cand.supplier_id
                  AND e.template_id = cand.template_id AND e.price = cand.price)
