-- Captions for dates 2024-01-01 to 2024-03-31, every supplier and every card journal.
SELECT 1 AS pos, 'Date' AS caption, '2024/01/01 ~ 2024/03/31' AS value
UNION ALL
SELECT 2, 'Partner', coalesce(string_agg(CASE WHEN ref IS NULL OR ref = '' THEN name ELSE ref END, ', ' ORDER BY id), '')
FROM partner WHERE is_supplier
UNION ALL
SELECT 3, 'Payment method', coalesce(string_agg(name, ', ' ORDER BY id), '') FROM journal WHERE feed_payment_type = 'credit_card'
UNION ALL
SELECT 4, 'Order', ''
