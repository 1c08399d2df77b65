-- Order lines of shop items beside the prices valid when the order was placed.
WITH landed AS (
    SELECT backend_id, item_id, fetched_at,
           coalesce(try_strptime(update_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']),
                    try_strptime(regist_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) - INTERVAL 9 HOUR AS valid_from,
           TRY_CAST(nullif(trim(teika), '') AS DECIMAL(20, 4)) AS list_price, TRY_CAST(nullif(trim(shire_price), '') AS DECIMAL(20, 4)) AS cost
    FROM shop_item_feed
), versions AS (
    SELECT * FROM landed WHERE valid_from IS NOT NULL AND list_price IS NOT NULL AND cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY backend_id, item_id, valid_from ORDER BY fetched_at DESC, list_price DESC, cost DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY (list_price, cost) IS DISTINCT FROM lag((list_price, cost)) OVER (PARTITION BY backend_id, item_id ORDER BY valid_from)
), history AS (
    SELECT backend_id, item_id, valid_from, lead(valid_from) OVER (PARTITION BY backend_id, item_id ORDER BY valid_from) AS valid_to, list_price, cost
    FROM changes
), lines AS (
    SELECT id AS sale_order_id, date_order, unnest(order_line) AS l FROM sale_order
)
SELECT s.sale_order_id, s.l.id AS sale_line_id, h.list_price, h.cost AS list_cost,
       CAST(s.l.price_unit - h.list_price AS DECIMAL(38, 4)) AS price_gap, CAST(s.l.cost - h.cost AS DECIMAL(38, 4)) AS cost_gap
FROM lines s JOIN product p ON p.id = s.l.product_id AND p.backend_id IS NOT NULL AND p.feed_item_id IS NOT NULL
LEFT JOIN history h ON h.backend_id = p.backend_id AND h.item_id = p.feed_item_id AND h.valid_from <= s.date_order
    AND (h.valid_to IS NULL OR s.date_order < h.valid_to)
