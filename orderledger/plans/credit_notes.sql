-- Full opened refunds for the opened invoices and bills of orders cancelled in the shop since the snapshot.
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
open_docs AS (
    SELECT * FROM invoice i WHERE i.state NOT IN ('draft', 'cancel')
      AND NOT EXISTS (SELECT 1 FROM invoice r WHERE r.refund_invoice_id = i.id)
),
docs AS (
    SELECT i.id, i.type, i.number, i.amount_total, c.sale_order_id, c.cancel_date
    FROM open_docs i JOIN c ON i.origin = c.name WHERE i.type = 'out_invoice'
    UNION
    SELECT i.id, i.type, i.number, i.amount_total, c.sale_order_id, c.cancel_date
    FROM open_docs i JOIN purchase_order p ON i.origin = p.name JOIN c ON p.origin = c.name WHERE i.type = 'in_invoice'
)
SELECT id AS invoice_id, sale_order_id, CASE WHEN type = 'out_invoice' THEN 'out_refund' ELSE 'in_refund' END AS refund_type,
       amount_total, number AS origin, 'open' AS state, CAST(cancel_date AS DATE) AS date_invoice
FROM docs
