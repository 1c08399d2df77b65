-- Ordered, delivered and invoiced quantities and amounts per sale order.
WITH ordered AS (
    SELECT id AS sale_order_id, coalesce(list_sum(list_transform(order_line, lambda l: coalesce(l.quantity, 0))), 0) AS ordered_qty, cancelled
    FROM sale_order
),
mq AS (
    SELECT m.id, m.group_sale_id, m.picking_code,
           coalesce(sum(x.ml.qty_done) FILTER (WHERE x.ml.state = 'done'), 0) AS q
    FROM stock_move m LEFT JOIN (SELECT id, unnest(move_lines) AS ml FROM stock_move) x ON x.id = m.id
    WHERE m.state = 'done' AND m.group_sale_id IS NOT NULL
    GROUP BY 1, 2, 3
),
delivered AS (
    SELECT group_sale_id AS sale_order_id,
           sum(CASE WHEN picking_code = 'outgoing' THEN q WHEN picking_code = 'incoming' THEN -q END) AS delivered_qty
    FROM mq GROUP BY 1
),
inv AS (
    SELECT s.id AS sale_order_id, i.id AS invoice_id, i.amount_total FROM sale_order s JOIN invoice i ON i.origin = s.name
    WHERE i.type = 'out_invoice' AND i.state NOT IN ('draft', 'cancel')
),
links AS (SELECT DISTINCT id AS payment_id, unnest(invoice_ids) AS invoice_id FROM payment),
paid AS (
    SELECT sale_order_id, sum(amount) AS paid_amount FROM (
        SELECT DISTINCT inv.sale_order_id, p.id, p.amount
        FROM inv JOIN links l ON l.invoice_id = inv.invoice_id JOIN payment p ON p.id = l.payment_id
        WHERE p.state = 'posted' AND p.payment_type = 'inbound'
    ) GROUP BY 1
)
SELECT o.sale_order_id, CAST(o.ordered_qty AS DECIMAL(38, 4)) AS ordered_qty,
       CAST(coalesce(d.delivered_qty, 0) AS DECIMAL(38, 4)) AS delivered_qty,
       CAST(coalesce((SELECT sum(amount_total) FROM inv WHERE inv.sale_order_id = o.sale_order_id), 0) AS DECIMAL(38, 4)) AS invoiced_amount,
       CAST(coalesce(p.paid_amount, 0) AS DECIMAL(38, 4)) AS paid_amount,
       o.cancelled
FROM ordered o LEFT JOIN delivered d USING (sale_order_id) LEFT JOIN paid p USING (sale_order_id)
