-- Code of the lowest-sequence coded supplier price per template and supplier.
WITH s AS (
    SELECT DISTINCT p.template_id, x.s.id AS seller_id, x.s.supplier_id, x.s.sequence, x.s.product_code
    FROM product p, (SELECT unnest(p.seller_ids) AS s) x
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY template_id, supplier_id
                                 ORDER BY sequence ASC NULLS LAST, seller_id) AS r
    FROM s WHERE product_code IS NOT NULL
)
SELECT template_id, supplier_id, product_code FROM ranked WHERE r = 1
