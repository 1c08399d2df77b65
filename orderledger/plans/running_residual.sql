-- Running unpaid balance of each customer invoice over its posted payments.
WITH links AS (
    SELECT DISTINCT id AS payment_id, unnest(invoice_ids) AS invoice_id FROM payment
),
pairs AS (
    SELECT l.payment_id, l.invoice_id, p.payment_type, p.payment_date, p.created_at, p.amount,
           CASE WHEN p.currency = 'JPY' THEN p.amount ELSE coalesce(p.amount * p.exchange_rate, 0) END AS amount_base
    FROM links l JOIN payment p ON p.id = l.payment_id
    WHERE p.state = 'posted'
),
inv AS (
    SELECT id AS invoice_id, type, amount_total,
           CASE WHEN currency = 'JPY' THEN amount_total ELSE coalesce(amount_total * exchange_rate, 0) END AS total_base
    FROM invoice WHERE type IN ('out_invoice', 'out_refund')
)
SELECT invoice_id, payment_id,
       CAST(CASE WHEN type = 'out_invoice' THEN amount_total ELSE -amount_total END
            + sum(CASE WHEN payment_type = 'inbound' THEN -amount ELSE amount END) OVER w AS DECIMAL(38, 4)) AS residual,
       CAST(CASE WHEN type = 'out_invoice' THEN total_base ELSE -total_base END
            + sum(CASE WHEN payment_type = 'inbound' THEN -amount_base ELSE amount_base END) OVER w AS DECIMAL(38, 12)) AS residual_base
FROM pairs JOIN inv USING (invoice_id)
WINDOW w AS (PARTITION BY invoice_id ORDER BY payment_date, created_at, payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
