-- Done outgoing sales moves whose sale line has no non-cancelled customer invoice line.
WITH billed AS (
    SELECT DISTINCT unnest(x.l.sale_line_ids) AS sale_line_id
    FROM invoice i, (SELECT unnest(i.invoice_line) AS l) x
    WHERE i.type = 'out_invoice' AND i.state <> 'cancel'
),
owners AS (SELECT s.id AS sale_order_id, x.l.id AS sale_line_id FROM sale_order s, (SELECT unnest(s.order_line) AS l) x)
SELECT m.id AS move_id, o.sale_order_id, m.product_id, m.quantity,
       CAST(timezone('Asia/Tokyo', timezone('UTC', m.scheduled_date)) AS DATE) AS scheduled_day
FROM stock_move m LEFT JOIN owners o ON o.sale_line_id = m.sale_line_id
WHERE m.state = 'done' AND m.picking_code = 'outgoing' AND m.sale_line_id IS NOT NULL
  AND m.sale_line_id NOT IN (SELECT sale_line_id FROM billed WHERE sale_line_id IS NOT NULL)
