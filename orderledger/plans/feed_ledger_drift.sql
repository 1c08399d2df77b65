-- Shop orders whose latest state before the snapshot disagrees with the ledger.
WITH rows AS (
    SELECT backend_id, order_no, fetched_at, NOT (cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$')) AS shop_cancelled
    FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0)) AND fetched_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
),
latest AS (
    SELECT backend_id, order_no, arg_max(shop_cancelled, fetched_at) AS shop_cancelled FROM rows GROUP BY 1, 2
),
known AS (
    SELECT k.backend_id, k.external_id, k.sale_order_id, s.cancelled FROM (
        SELECT backend_id, external_id, min(id) AS sale_order_id FROM sale_order
        WHERE backend_id IS NOT NULL AND external_id IS NOT NULL GROUP BY 1, 2
    ) k JOIN sale_order s ON s.id = k.sale_order_id
),
issues AS (
    SELECT l.backend_id, l.order_no,
           CASE WHEN k.sale_order_id IS NULL THEN 'missing'
                WHEN l.shop_cancelled AND NOT k.cancelled THEN 'cancel_not_applied'
                WHEN k.cancelled AND NOT l.shop_cancelled THEN 'cancel_unknown_to_shop' END AS issue
    FROM latest l LEFT JOIN known k ON k.backend_id = l.backend_id AND k.external_id = CAST(l.order_no AS VARCHAR)
)
SELECT * FROM issues WHERE issue IS NOT NULL
