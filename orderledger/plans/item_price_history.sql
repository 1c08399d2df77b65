-- Periods of equal prices of each shop item.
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
)
SELECT * FROM history
