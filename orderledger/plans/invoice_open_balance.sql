-- Outstanding balance of each open customer invoice and refund as of 2025-09-30.
WITH inv AS (
    SELECT id AS invoice_id, type, partner_id, currency, amount_total, date_invoice FROM invoice
    WHERE type IN ('out_invoice', 'out_refund') AND state NOT IN ('draft', 'cancel')
      AND date_invoice IS NOT NULL AND date_invoice <= DATE '2025-09-30'
),
links AS (SELECT DISTINCT id AS payment_id, unnest(invoice_ids) AS invoice_id FROM payment),
paid AS (
    SELECT l.invoice_id,
           sum(CASE WHEN p.payment_type = 'inbound' THEN p.amount END) AS paid_in,
           sum(CASE WHEN p.payment_type = 'outbound' THEN p.amount END) AS paid_out
    FROM links l JOIN payment p ON p.id = l.payment_id
    WHERE p.state = 'posted' AND p.payment_date <= DATE '2025-09-30'
    GROUP BY l.invoice_id
)
SELECT i.invoice_id, i.type, i.partner_id, i.currency,
       CAST(coalesce(paid_in, 0) AS DECIMAL(38, 4)) AS paid_in,
       CAST(coalesce(paid_out, 0) AS DECIMAL(38, 4)) AS paid_out,
       CAST(CASE WHEN i.type = 'out_invoice' THEN amount_total ELSE -amount_total END
            - coalesce(paid_in, 0) + coalesce(paid_out, 0) AS DECIMAL(38, 4)) AS balance,
       CAST(DATE '2025-09-30' - date_invoice AS INTEGER) AS days_open
FROM inv i LEFT JOIN paid USING (invoice_id)
