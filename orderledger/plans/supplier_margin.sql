-- Monthly billed purchase cost per supplier net of vendor refunds, in base currency.
WITH l AS (
    SELECT i.id AS invoice_id, i.type, i.partner_id, i.date_invoice, i.currency, i.exchange_rate, unnest(i.invoice_line) AS l
    FROM invoice i
    WHERE i.type IN ('in_invoice', 'in_refund') AND i.state <> 'cancel' AND i.date_invoice IS NOT NULL
)
SELECT l.partner_id AS supplier_id, CAST(date_trunc('month', l.date_invoice) AS DATE) AS month,
       coalesce(p.name, '') AS supplier_name,
       count(DISTINCT CASE WHEN l.type = 'in_invoice' THEN l.invoice_id END) AS bills,
       CAST(sum(CASE WHEN l.type = 'in_refund' THEN -1 ELSE 1 END
                * CASE WHEN l.currency IS NULL OR l.currency = 'JPY' THEN l.l.price_subtotal
                       ELSE l.l.price_subtotal * coalesce(nullif(l.exchange_rate, 0), 1) END) AS DECIMAL(38, 12)) AS cost
FROM l LEFT JOIN partner p ON p.id = l.partner_id
WHERE l.l.purchase_line_id IS NOT NULL
GROUP BY 1, 2, 3
