-- Originating sale order and customer of each done company-1 receipt move.
WITH pl AS (SELECT p.id AS purchase_order_id, p.origin, x.l.id AS purchase_line_id
            FROM purchase_order p, (SELECT unnest(p.order_line) AS l) x),
so AS (SELECT name, min(id) AS sale_order_id FROM sale_order WHERE name IS NOT NULL GROUP BY name)
SELECT m.id AS move_id, pl.purchase_order_id, so.sale_order_id,
       coalesce(c.ref, '') AS customer_ref, coalesce(c.name, '') AS customer_name
FROM stock_move m
LEFT JOIN pl ON pl.purchase_line_id = m.purchase_line_id
LEFT JOIN so ON so.name = pl.origin
LEFT JOIN sale_order s ON s.id = so.sale_order_id
LEFT JOIN partner c ON c.id = s.partner_id
WHERE m.state = 'done' AND m.company_id = 1 AND m.picking_code = 'incoming' AND m.purchase_line_id IS NOT NULL
