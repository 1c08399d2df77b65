-- One code per template: lowest supplier id with a code, then lowest sequence.
WITH s AS (
    SELECT DISTINCT p.template_id, x.s.id AS seller_id, x.s.supplier_id, x.s.sequence, x.s.product_code
    FROM product p, (SELECT unnest(p.seller_ids) AS s) x
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY template_id
                                 ORDER BY supplier_id ASC NULLS LAST, sequence ASC NULLS LAST, seller_id) AS r
    FROM s WHERE product_code IS NOT NULL
)
SELECT template_id, product_code FROM ranked WHERE r = 1
