-- Purchase orders of each sale order, by origin.
SELECT s.id AS sale_order_id, p.id AS purchase_order_id
FROM sale_order s LEFT JOIN purchase_order p ON p.origin = s.name
