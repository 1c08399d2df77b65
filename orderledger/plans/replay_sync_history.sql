-- Orders inserted or cancelled by each daily batch landed since 2025-10-01 00:00 UTC.
WITH rows AS (
    SELECT backend_id, order_no, CAST(timezone('UTC', fetched_at) AS DATE) AS batch_day,
           NOT (cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$')) AS has_cancel
    FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0)) AND fetched_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
),
per AS (
    SELECT backend_id, order_no, min(batch_day) AS first_day, min(batch_day) FILTER (WHERE has_cancel) AS cancel_day
    FROM rows GROUP BY 1, 2
),
known AS (
    SELECT k.backend_id, k.external_id, k.sale_order_id, s.cancelled FROM (
        SELECT backend_id, external_id, min(id) AS sale_order_id FROM sale_order
        WHERE backend_id IS NOT NULL AND external_id IS NOT NULL GROUP BY 1, 2
    ) k JOIN sale_order s ON s.id = k.sale_order_id
),
j AS (SELECT p.*, k.sale_order_id, k.cancelled FROM per p
      LEFT JOIN known k ON k.backend_id = p.backend_id AND k.external_id = CAST(p.order_no AS VARCHAR))
SELECT backend_id, order_no, first_day AS batch_day, 'insert' AS transition FROM j WHERE sale_order_id IS NULL
UNION ALL
SELECT backend_id, order_no, cancel_day, 'cancel' FROM j
WHERE cancel_day IS NOT NULL AND ((sale_order_id IS NULL AND cancel_day > first_day) OR (sale_order_id IS NOT NULL AND NOT cancelled))
