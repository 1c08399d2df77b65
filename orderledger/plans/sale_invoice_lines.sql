-- Customer invoice lines of each sale line, with tax and base amounts.
WITH l AS (
    SELECT i.id AS invoice_id, i.number, i.state, i.currency, i.exchange_rate, unnest(i.invoice_line) AS l
    FROM invoice i WHERE i.type = 'out_invoice'
),
b AS (
    SELECT DISTINCT invoice_id, number, state, currency, exchange_rate, l.id AS invoice_line_id,
           l.price_subtotal AS amount, l.price_total - l.price_subtotal AS tax, unnest(l.sale_line_ids) AS sale_line_id
    FROM l
)
SELECT sale_line_id, invoice_line_id, invoice_id, number, state,
       CAST(amount AS DECIMAL(20, 4)) AS amount, CAST(tax AS DECIMAL(20, 4)) AS tax,
       CAST(CASE WHEN currency IS NULL OR currency = 'JPY' THEN amount
                 ELSE amount * coalesce(nullif(exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS amount_base,
       CAST(CASE WHEN currency IS NULL OR currency = 'JPY' THEN tax
                 ELSE tax * coalesce(nullif(exchange_rate, 0), 1) END AS DECIMAL(38, 12)) AS tax_base,
       exchange_rate
FROM b
