-- Refund lines reaching each sale line through the invoice they reverse, by product.
WITH billed AS (
    SELECT DISTINCT invoice_id, product_id, sale_line_id FROM (
        SELECT i.id AS invoice_id, x.l.product_id, unnest(x.l.sale_line_ids) AS sale_line_id
        FROM invoice i, (SELECT unnest(i.invoice_line) AS l) x
        WHERE i.type = 'out_invoice'
    )
    WHERE product_id IS NOT NULL
),
refund AS (
    SELECT i.id AS refund_id, i.refund_invoice_id, i.number, i.state, i.currency, i.exchange_rate, unnest(i.invoice_line) AS l
    FROM invoice i WHERE i.type = 'out_refund' AND i.refund_invoice_id IS NOT NULL
)
SELECT b.sale_line_id, r.l.id AS refund_line_id, r.refund_id, r.number, r.state,
       r.l.price_subtotal AS amount, CAST(r.l.price_total - r.l.price_subtotal AS DECIMAL(20, 4)) AS tax,
       CAST(CASE WHEN r.currency IS NULL OR r.currency = 'JPY' THEN r.l.price_subtotal
                 ELSE r.l.price_subtotal * coalesce(nullif(r.exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS amount_base,
       CAST(CASE WHEN r.currency IS NULL OR r.currency = 'JPY' THEN r.l.price_total - r.l.price_subtotal
                 ELSE (r.l.price_total - r.l.price_subtotal) * coalesce(nullif(r.exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS tax_base
FROM billed b JOIN refund r ON r.refund_invoice_id = b.invoice_id AND r.l.product_id = b.product_id
