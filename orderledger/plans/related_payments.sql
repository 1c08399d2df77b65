-- Posted payments brought in through refunds of the seed invoices.
WITH links AS (SELECT DISTINCT id AS payment_id, unnest(invoice_ids) AS invoice_id FROM payment),
seed AS (
    SELECT l.payment_id, l.invoice_id
    FROM links l JOIN payment p ON p.id = l.payment_id JOIN journal j ON j.id = p.journal_id
    JOIN invoice i ON i.id = l.invoice_id JOIN partner r ON r.id = i.partner_id
    WHERE p.state = 'posted' AND p.payment_type = 'inbound'
      AND i.type IN ('out_invoice', 'out_refund') AND i.company_id = 1
),
targets AS (SELECT id AS invoice_id FROM invoice WHERE refund_invoice_id IN (SELECT invoice_id FROM seed))
SELECT DISTINCT l.payment_id
FROM links l JOIN payment p ON p.id = l.payment_id
WHERE p.state = 'posted' AND l.invoice_id IN (SELECT invoice_id FROM targets)
  AND l.payment_id NOT IN (SELECT payment_id FROM seed)
