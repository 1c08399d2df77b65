-- Gross profit of every sale order in base currency.
WITH lines AS (
    SELECT id AS invoice_id, type, currency, exchange_rate, unnest(invoice_line) AS l FROM invoice WHERE state NOT IN ('draft', 'cancel')
), amounts AS (
    SELECT invoice_id, type, l, CAST((CASE WHEN type IN ('out_refund', 'in_refund') THEN -1 ELSE 1 END) * l.price_subtotal AS DECIMAL(20, 4))
        * CAST(CASE WHEN currency = 'JPY' THEN 1 ELSE coalesce(nullif(exchange_rate, 0), 1) END AS DECIMAL(16, 8)) AS amount
    FROM lines
), order_lines AS (
    SELECT id AS order_id, unnest(order_line).id AS sale_line_id FROM sale_order
), revenue AS (
    SELECT order_id, sum(amount) AS revenue
    FROM (SELECT DISTINCT order_id, invoice_id, a.l.id AS line_id, amount FROM (SELECT *, unnest(l.sale_line_ids) AS sale_line_id FROM amounts
          WHERE type IN ('out_invoice', 'out_refund')) a JOIN order_lines USING (sale_line_id))
    GROUP BY order_id
), bought AS (
    SELECT unnest(p.order_line).id AS purchase_line_id, s.order_id
    FROM purchase_order p JOIN (SELECT name, min(id) AS order_id FROM sale_order GROUP BY name) s ON s.name = p.origin
), cost AS (
    SELECT order_id, sum(amount) AS cost FROM amounts a JOIN bought b ON b.purchase_line_id = a.l.purchase_line_id
    WHERE type IN ('in_invoice', 'in_refund') GROUP BY order_id
)
SELECT id AS sale_order_id, coalesce(revenue, 0) AS revenue_base, coalesce(cost, 0) AS cost_base, coalesce(revenue, 0) - coalesce(cost, 0) AS profit_base
FROM sale_order LEFT JOIN revenue r ON r.order_id = id LEFT JOIN cost c ON c.order_id = id
