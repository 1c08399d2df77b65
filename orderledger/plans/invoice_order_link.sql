-- Sale order of every invoice: by origin, or for a refund through the reversed invoice.
WITH by_name AS (SELECT name, min(id) AS so_id FROM sale_order WHERE name IS NOT NULL GROUP BY name),
by_number AS (SELECT number, min(id) AS rev_id FROM invoice WHERE number IS NOT NULL GROUP BY number),
hop AS (
    SELECT i.id AS invoice_id, i.type, i.origin,
           CASE WHEN i.type IN ('out_refund', 'in_refund') THEN n.rev_id END AS rev_id
    FROM invoice i LEFT JOIN by_number n ON i.type IN ('out_refund', 'in_refund') AND n.number = i.origin
),
keyed AS (
    SELECT h.invoice_id, h.type,
           CASE WHEN h.type IN ('out_refund', 'in_refund') THEN r.origin ELSE h.origin END AS order_key,
           CASE WHEN h.type IN ('out_refund', 'in_refund') AND h.rev_id IS NOT NULL THEN r.origin ELSE h.origin END AS label
    FROM hop h LEFT JOIN invoice r ON r.id = h.rev_id
)
SELECT k.invoice_id, k.type, b.so_id AS sale_order_id, coalesce(k.label, '') AS order_label
FROM keyed k LEFT JOIN by_name b ON b.name = k.order_key
