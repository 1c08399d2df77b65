-- Reverse moves for the done forward moves of orders cancelled in the shop since the snapshot.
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
c AS (SELECT tr.sale_order_id, tr.cancel_date, s.name FROM tr JOIN sale_order s ON s.id = tr.sale_order_id
      WHERE tr.transition = 'cancel'),
pl AS (SELECT p.origin, x.l.id AS purchase_line_id FROM purchase_order p, (SELECT unnest(p.order_line) AS l) x),
fwd AS (
    SELECT m.id, m.picking_code, m.sale_line_id, m.purchase_line_id, m.quantity, c.sale_order_id, c.cancel_date
    FROM stock_move m JOIN c ON c.sale_order_id = m.group_sale_id
    WHERE m.state = 'done' AND m.picking_code = 'outgoing'
    UNION
    SELECT m.id, m.picking_code, m.sale_line_id, m.purchase_line_id, m.quantity, c.sale_order_id, c.cancel_date
    FROM stock_move m JOIN pl ON pl.purchase_line_id = m.purchase_line_id JOIN c ON c.name = pl.origin
    WHERE m.state = 'done' AND m.picking_code = 'incoming'
)
SELECT f.id AS source_move_id, f.sale_order_id,
       CASE WHEN f.picking_code = 'outgoing' THEN 'incoming' ELSE 'outgoing' END AS code,
       f.quantity, f.cancel_date AS scheduled_date, 'done' AS state
FROM fwd f
WHERE NOT (f.picking_code = 'outgoing' AND EXISTS (
          SELECT 1 FROM stock_move r WHERE r.state = 'done' AND r.picking_code = 'incoming' AND r.sale_line_id = f.sale_line_id))
  AND NOT (f.picking_code = 'incoming' AND EXISTS (
          SELECT 1 FROM stock_move r WHERE r.state = 'done' AND r.picking_code = 'outgoing' AND r.purchase_line_id = f.purchase_line_id))
