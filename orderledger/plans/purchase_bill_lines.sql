-- Vendor bill and vendor refund lines of each purchase line.
WITH l AS (
    SELECT i.type, i.number, i.state, i.currency, i.exchange_rate, unnest(i.invoice_line) AS l
    FROM invoice i WHERE i.type IN ('in_invoice', 'in_refund')
)
SELECT l.purchase_line_id, l.id AS invoice_line_id, type = 'in_refund' AS is_refund, number, state,
       l.price_unit, l.price_subtotal AS amount, CAST(l.price_total - l.price_subtotal AS DECIMAL(20, 4)) AS tax,
       CAST(CASE WHEN currency IS NULL OR currency = 'JPY' THEN l.price_subtotal
                 ELSE l.price_subtotal * coalesce(nullif(exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS amount_base,
       CAST(CASE WHEN currency IS NULL OR currency = 'JPY' THEN l.price_total - l.price_subtotal
                 ELSE (l.price_total - l.price_subtotal) * coalesce(nullif(exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS tax_base
FROM l WHERE l.purchase_line_id IS NOT NULL
