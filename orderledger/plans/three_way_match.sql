-- Ordered, received and billed quantities and billed amount of each purchase line.
WITH pl AS (SELECT p.id AS purchase_order_id, x.l.id AS purchase_line_id, x.l.quantity AS ordered_qty
            FROM purchase_order p, (SELECT unnest(p.order_line) AS l) x),
mq AS (
    SELECT m.id, m.purchase_line_id, m.picking_code, sum(x.ml.qty_done) FILTER (WHERE x.ml.state = 'done') AS q
    FROM stock_move m LEFT JOIN (SELECT id, unnest(move_lines) AS ml FROM stock_move) x ON x.id = m.id
    WHERE m.state = 'done' AND m.purchase_line_id IS NOT NULL
    GROUP BY m.id, m.purchase_line_id, m.picking_code
),
rec AS (
    SELECT purchase_line_id,
           sum(CASE WHEN picking_code = 'incoming' THEN coalesce(q, 0) WHEN picking_code = 'outgoing' THEN -coalesce(q, 0) END) AS received
    FROM mq GROUP BY purchase_line_id
),
bl AS (
    SELECT i.type, unnest(i.invoice_line) AS l FROM invoice i
    WHERE i.type IN ('in_invoice', 'in_refund') AND i.state <> 'cancel'
),
bill AS (
    SELECT l.purchase_line_id,
           sum(CASE WHEN l.price_unit <> 0 THEN CAST(l.price_subtotal AS DECIMAL(38, 18)) / l.price_unit END
               * CASE WHEN type = 'in_refund' THEN -1 ELSE 1 END) AS billed_qty,
           sum(CASE WHEN type = 'in_refund' THEN -l.price_subtotal ELSE l.price_subtotal END) AS billed_amount
    FROM bl WHERE l.purchase_line_id IS NOT NULL GROUP BY 1
)
SELECT pl.purchase_line_id, pl.purchase_order_id, pl.ordered_qty,
       CAST(coalesce(received, 0) AS DECIMAL(38, 4)) AS received_qty,
       CAST(coalesce(billed_qty, 0) AS DECIMAL(38, 4)) AS billed_qty,
       CAST(coalesce(billed_amount, 0) AS DECIMAL(38, 4)) AS billed_amount,
       pl.ordered_qty = CAST(coalesce(received, 0) AS DECIMAL(38, 4))
       AND CAST(coalesce(billed_qty, 0) AS DECIMAL(38, 4)) = CAST(coalesce(received, 0) AS DECIMAL(38, 4)) AS matched
FROM pl LEFT JOIN rec USING (purchase_line_id) LEFT JOIN bill USING (purchase_line_id)
