-- Product codes held by two or more products.
SELECT default_code, count(*) AS products, list_sort(list(id)) AS product_ids, min(id) AS adopted_id
FROM product WHERE default_code IS NOT NULL
GROUP BY default_code HAVING count(*) >= 2
