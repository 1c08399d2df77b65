-- Net shipped quantity and invoiced amount of each cancelled sale order.
WITH c AS (SELECT id AS sale_order_id, name FROM sale_order WHERE cancelled),
q AS (
    SELECT group_sale_id AS sale_order_id,
           sum(CASE WHEN picking_code = 'outgoing' THEN quantity WHEN picking_code = 'incoming' THEN -quantity END) AS qty
    FROM stock_move WHERE state = 'done' AND group_sale_id IS NOT NULL GROUP BY 1
),
inv AS (
    SELECT c.sale_order_id, i.id, i.amount_total FROM c JOIN invoice i ON i.origin = c.name
    WHERE i.type = 'out_invoice' AND i.state NOT IN ('draft', 'cancel')
),
ref AS (
    SELECT inv.sale_order_id, sum(r.amount_total) AS refunded FROM inv JOIN invoice r ON r.refund_invoice_id = inv.id
    WHERE r.type = 'out_refund' AND r.state NOT IN ('draft', 'cancel') GROUP BY 1
),
billed AS (SELECT sale_order_id, sum(amount_total) AS billed FROM inv GROUP BY 1)
SELECT c.sale_order_id,
       CAST(coalesce(q.qty, 0) AS DECIMAL(38, 4)) AS net_qty,
       CAST(coalesce(billed, 0) - coalesce(refunded, 0) AS DECIMAL(38, 4)) AS net_amount,
       coalesce(q.qty, 0) = 0 AND coalesce(billed, 0) - coalesce(refunded, 0) = 0 AS balanced
FROM c LEFT JOIN q USING (sale_order_id) LEFT JOIN billed USING (sale_order_id) LEFT JOIN ref USING (sale_order_id)
