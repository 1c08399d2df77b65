-- Balances of customer invoices, refunds and payments that settle each other, directly or through others.
WITH RECURSIVE documents AS (
    SELECT * FROM invoice WHERE type IN ('out_invoice', 'out_refund') AND state NOT IN ('draft', 'cancel')
), named AS (
    SELECT DISTINCT p.id, i.invoice_id FROM payment p, unnest(p.invoice_ids) AS i(invoice_id)
    WHERE p.state = 'posted' AND i.invoice_id IN (SELECT id FROM documents)
), links AS (
    SELECT a.invoice_id AS a, b.invoice_id AS b FROM named a JOIN named b USING (id)
    UNION SELECT id, refund_invoice_id FROM documents WHERE type = 'out_refund' AND refund_invoice_id IN (SELECT id FROM documents)
    UNION SELECT refund_invoice_id, id FROM documents WHERE type = 'out_refund' AND refund_invoice_id IN (SELECT id FROM documents)
), reached AS (
    SELECT id, id AS other FROM documents
    UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
), groups AS (
    SELECT id, min(other) AS group_id FROM reached GROUP BY id
), parts AS (
    SELECT id AS invoice_id, currency, type AS kind, CASE type WHEN 'out_refund' THEN -amount_total ELSE amount_total END AS amount FROM documents
    UNION ALL
    SELECT n.invoice_id, p.currency, 'payment', CASE p.payment_type WHEN 'inbound' THEN -p.amount ELSE p.amount END
    FROM payment p JOIN (SELECT id, min(invoice_id) AS invoice_id FROM named GROUP BY id) n ON n.id = p.id
), totals AS (
    SELECT group_id, currency, count(*) FILTER (kind = 'out_invoice') AS invoices, count(*) FILTER (kind = 'out_refund') AS refunds,
           count(*) FILTER (kind = 'payment') AS payments, sum(amount) AS balance
    FROM parts JOIN groups ON groups.id = parts.invoice_id GROUP BY group_id, currency
)
SELECT *, bool_and(balance = 0) OVER (PARTITION BY group_id) AS closed FROM totals
