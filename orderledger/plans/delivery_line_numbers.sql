-- Line numbers of consecutive rows sharing a non-empty invoice number, in (order name, move id) order.
WITH inv AS (
    SELECT DISTINCT i.number, x.l.id AS line_id, unnest(x.l.sale_line_ids) AS sale_line_id
    FROM invoice i, (SELECT unnest(i.invoice_line) AS l) x WHERE i.type = 'out_invoice' AND i.state <> 'cancel'
),
nums AS (SELECT sale_line_id, string_agg(coalesce(number, ''), ',' ORDER BY line_id) AS n FROM inv GROUP BY 1),
owners AS (SELECT s.name, x.l.id AS sale_line_id FROM sale_order s, (SELECT unnest(s.order_line) AS l) x),
rows AS (
    SELECT m.id AS move_id, coalesce(nums.n, '') AS invoice_number, o.name
    FROM stock_move m LEFT JOIN nums ON nums.sale_line_id = m.sale_line_id
    LEFT JOIN owners o ON o.sale_line_id = m.sale_line_id
    WHERE m.state = 'done' AND m.company_id = 1 AND m.picking_code = 'outgoing' AND m.sale_line_id IS NOT NULL
),
pos AS (SELECT *, row_number() OVER (ORDER BY name ASC NULLS LAST, move_id) AS p FROM rows),
runs AS (
    SELECT *, p - row_number() OVER (PARTITION BY invoice_number ORDER BY p) AS island FROM pos
)
SELECT move_id, invoice_number,
       CASE WHEN invoice_number = '' THEN 1
            ELSE row_number() OVER (PARTITION BY invoice_number, island ORDER BY p) END AS line_no
FROM runs
