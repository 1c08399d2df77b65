-- Total tax percentage of each product, no compounding.
SELECT id AS product_id,
       CAST(coalesce(list_sum(list_transform(tax_percents, lambda x: coalesce(x, 0))), 0) AS DECIMAL(19, 4)) AS total_percent
FROM product
