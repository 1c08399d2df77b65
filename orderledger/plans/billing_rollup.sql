-- Roll-up of each sale line's non-cancelled customer invoice lines.
WITH l AS (
    SELECT i.id AS invoice_id, i.number, i.state, i.currency, i.exchange_rate, unnest(i.invoice_line) AS l
    FROM invoice i WHERE i.type = 'out_invoice' AND i.state <> 'cancel'
),
b AS (
    SELECT DISTINCT invoice_id, number, state, currency, exchange_rate, l.id AS invoice_line_id,
           l.price_subtotal AS amount, l.price_total - l.price_subtotal AS tax, unnest(l.sale_line_ids) AS sale_line_id
    FROM l
),
c AS (
    SELECT *, CASE WHEN currency IS NULL OR currency = 'JPY' THEN 1 ELSE coalesce(nullif(exchange_rate, 0), 1) END AS f
    FROM b
)
SELECT sale_line_id,
       CAST(sum(amount) AS DECIMAL(38, 4)) AS amount,
       CAST(sum(tax) AS DECIMAL(38, 4)) AS tax_amount,
       CAST(sum(amount * f) AS DECIMAL(38, 12)) AS amount_base,
       CAST(sum(tax * f) AS DECIMAL(38, 12)) AS tax_amount_base,
       CASE WHEN min(state) = max(state) THEN min(state) ELSE 'N/A' END AS status,
       CAST(CASE WHEN count(exchange_rate) = 0 THEN NULL
                 WHEN count(exchange_rate) = count(*) AND min(exchange_rate) = max(exchange_rate) THEN min(exchange_rate)
                 ELSE 0 END AS DECIMAL(16, 8)) AS exchange_rate,
       string_agg(coalesce(number, ''), ',' ORDER BY invoice_line_id) AS invoice_numbers
FROM c GROUP BY sale_line_id
