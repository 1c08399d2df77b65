-- Inbound customer payments of company 1 against each invoice they pay, with running balances.
WITH links AS (SELECT DISTINCT id AS payment_id, unnest(invoice_ids) AS invoice_id FROM payment),
seed AS (
    SELECT l.payment_id, l.invoice_id
    FROM links l JOIN payment p ON p.id = l.payment_id JOIN journal j ON j.id = p.journal_id
    JOIN invoice i ON i.id = l.invoice_id JOIN partner r ON r.id = i.partner_id
    WHERE p.state = 'posted' AND p.payment_type = 'inbound'
      AND i.type IN ('out_invoice', 'out_refund') AND i.company_id = 1
),
seed_invoices AS (SELECT DISTINCT invoice_id FROM seed),
related AS (
    SELECT DISTINCT l.payment_id FROM links l JOIN payment p ON p.id = l.payment_id
    WHERE p.state = 'posted'
      AND l.invoice_id IN (SELECT id FROM invoice WHERE refund_invoice_id IN (SELECT invoice_id FROM seed_invoices))
),
scope AS (SELECT payment_id FROM seed UNION SELECT payment_id FROM related),
by_name AS (SELECT name, min(id) AS so_id FROM sale_order WHERE name IS NOT NULL GROUP BY name),
by_number AS (SELECT number, min(id) AS rev_id FROM invoice WHERE number IS NOT NULL GROUP BY number),
link AS (
    SELECT i.id AS invoice_id, b.so_id AS sale_order_id,
           coalesce(b.name, CASE i.type WHEN 'out_invoice' THEN i.origin WHEN 'out_refund' THEN v.origin END) AS label
    FROM invoice i
    LEFT JOIN by_number n ON i.type IN ('out_refund', 'in_refund') AND n.number = i.origin
    LEFT JOIN invoice r ON r.id = n.rev_id
    LEFT JOIN invoice v ON v.id = i.refund_invoice_id
    LEFT JOIN by_name b ON b.name = CASE WHEN i.type IN ('out_refund', 'in_refund') THEN r.origin ELSE i.origin END
),
rows AS (
    SELECT l.payment_id, l.invoice_id, p.payment_type, p.payment_date, p.created_at, p.amount, p.exchange_rate AS prate,
           CASE WHEN p.currency = 'JPY' THEN p.amount ELSE coalesce(p.amount * p.exchange_rate, 0) END AS pbase,
           i.type, i.state, i.number, i.date_invoice, i.amount_total, i.mid,
           CASE WHEN i.currency = 'JPY' THEN i.amount_total ELSE coalesce(i.amount_total * i.exchange_rate, 0) END AS ibase,
           k.label,
           j.name AS journal_name, j.company_name, r.ref, r.name AS partner_name
    FROM links l
    JOIN scope s ON s.payment_id = l.payment_id
    JOIN payment p ON p.id = l.payment_id
    JOIN invoice i ON i.id = l.invoice_id
    JOIN journal j ON j.id = p.journal_id
    JOIN partner r ON r.id = i.partner_id
    LEFT JOIN link k ON k.invoice_id = i.id
)
SELECT payment_id, invoice_id,
       coalesce(label, '') AS order_number,
       coalesce(ref, '') AS shop_code, coalesce(partner_name, '') AS shop_name,
       coalesce(journal_name, '') AS payment_method, coalesce(company_name, '') AS journal_company_name,
       CASE WHEN payment_type = 'inbound' THEN 'P' ELSE 'R' END AS payment_flag,
       coalesce(number, '') AS invoice_number,
       coalesce(strftime(date_invoice, '%Y/%m/%d'), '') AS invoice_date,
       amount_total AS invoice_amount, CAST(ibase AS DECIMAL(38, 12)) AS invoice_amount_base,
       strftime(payment_date, '%Y/%m/%d') AS payment_date,
       amount AS payment_amount, CAST(pbase AS DECIMAL(38, 12)) AS payment_amount_base,
       prate AS payment_exchange_rate, coalesce(mid, '') AS mid,
       CAST(CASE WHEN type = 'out_invoice' THEN amount_total ELSE -amount_total END
            + sum(CASE WHEN payment_type = 'inbound' THEN -amount ELSE amount END) OVER w AS DECIMAL(38, 4)) AS residual,
       CAST(CASE WHEN type = 'out_invoice' THEN ibase ELSE -ibase END
            + sum(CASE WHEN payment_type = 'inbound' THEN -pbase ELSE pbase END) OVER w AS DECIMAL(38, 12)) AS residual_base,
       CASE state WHEN 'draft' THEN 'Draft' WHEN 'open' THEN 'Open' WHEN 'in_payment' THEN 'In Payment'
                  WHEN 'paid' THEN 'Paid' WHEN 'cancel' THEN 'Cancelled' ELSE '' END AS status
FROM rows
WINDOW w AS (PARTITION BY invoice_id ORDER BY payment_date, created_at, payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
