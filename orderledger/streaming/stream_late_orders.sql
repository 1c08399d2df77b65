-- When each new shop order had landed completely, or what it still waits for.
WITH listed AS (
    SELECT backend_id, order_no, min(fetched_at) AS listed_at
    FROM shop_order_feed
    WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0))
      AND (backend_id, CAST(order_no AS VARCHAR)) NOT IN (SELECT (backend_id, external_id) FROM sale_order WHERE backend_id IS NOT NULL AND external_id IS NOT NULL)
    GROUP BY ALL
), known AS (
    SELECT backend_id, feed_item_id AS item_id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS known_at FROM product
    UNION ALL SELECT backend_id, item_id, fetched_at FROM shop_item_feed
), first_known AS (
    SELECT backend_id, item_id, min(known_at) AS known_at FROM known GROUP BY ALL
), landed AS (
    SELECT row_number() OVER () AS row, backend_id, order_no, fetched_at, order_details FROM shop_order_feed WHERE len(order_details) > 0
), lines AS (
    SELECT row, backend_id, order_no, fetched_at, unnest(order_details).item_id AS item_id FROM landed
), complete AS (
    SELECT row, backend_id, order_no, greatest(any_value(fetched_at), max(known_at)) AS complete_at, count(*) = count(known_at) AS whole
    FROM lines LEFT JOIN first_known USING (backend_id, item_id) GROUP BY ALL
), ready AS (
    SELECT backend_id, order_no, min(complete_at) FILTER (whole) AS complete_at FROM complete GROUP BY ALL
)
SELECT l.backend_id, l.order_no, listed_at, CASE WHEN complete_at IS NOT NULL THEN greatest(listed_at, complete_at) END AS ready_at,
       CASE WHEN complete_at IS NOT NULL THEN '' WHEN r.order_no IS NOT NULL THEN 'items' ELSE 'details' END AS waits_for
FROM listed l LEFT JOIN ready r USING (backend_id, order_no)
