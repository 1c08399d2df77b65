-- Shipments and the receipts their goods came from: stretches of both that overlap when laid end to end.
WITH lines AS (
    SELECT id, company_id, product_id, picking_code, scheduled_date, purchase_line_id, unnest(move_lines) AS l
    FROM stock_move
    WHERE state = 'done' AND (sale_line_id IS NOT NULL OR purchase_line_id IS NOT NULL)
      AND picking_code IN ('incoming', 'outgoing') AND scheduled_date IS NOT NULL
), moves AS (
    SELECT id, company_id, product_id, picking_code, scheduled_date, purchase_line_id, sum(l.qty_done) AS quantity
    FROM lines WHERE l.state = 'done' GROUP BY ALL HAVING sum(l.qty_done) > 0
), placed AS (
    SELECT *, sum(quantity) OVER (PARTITION BY company_id, product_id, picking_code ORDER BY scheduled_date, id) AS ends FROM moves
), bought AS (
    SELECT l.id, l.price_unit FROM (SELECT unnest(order_line) AS l FROM purchase_order)
), shared AS (
    SELECT o.id AS out_move_id, i.id AS in_move_id, i.company_id, i.product_id, i.purchase_line_id,
           CAST(least(i.ends, o.ends) - greatest(i.ends - i.quantity, o.ends - o.quantity) AS DECIMAL(21, 4)) AS quantity
    FROM placed i JOIN placed o ON i.company_id = o.company_id AND i.product_id = o.product_id
     AND i.picking_code = 'incoming' AND o.picking_code = 'outgoing' AND i.ends > o.ends - o.quantity AND o.ends > i.ends - i.quantity
)
SELECT out_move_id, in_move_id, s.company_id, s.product_id, s.quantity,
       s.quantity * CAST(coalesce(b.price_unit, p.cost) AS DECIMAL(16, 4)) AS cost
FROM shared s LEFT JOIN bought b ON b.id = s.purchase_line_id LEFT JOIN product p ON p.id = s.product_id
