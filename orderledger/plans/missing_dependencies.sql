-- Unbound items of eligible orders, then unbound suppliers of those items.
WITH items AS (
    SELECT DISTINCT backend_id, item_id FROM (
        SELECT backend_id, unnest(order_details).item_id AS item_id FROM shop_order_feed WHERE (order_disp_no IS NOT NULL AND order_disp_no <> '' AND NOT (send_date IS NULL OR trim(send_date) = '' OR regexp_matches(send_date, '^0000-00-00 00:00:00(\.0+)?$')) AND free_item1 IS NOT NULL AND free_item1 <> '' AND (is_teiki_header_flg IS NULL OR trim(is_teiki_header_flg) = '' OR TRY_CAST(trim(is_teiki_header_flg) AS INTEGER) = 0))
    ) WHERE item_id IS NOT NULL AND item_id <> 0
      AND (backend_id, item_id) NOT IN (
          SELECT (backend_id, feed_item_id) FROM product WHERE backend_id IS NOT NULL AND feed_item_id IS NOT NULL)
),
suppliers AS (
    SELECT DISTINCT f.backend_id, f.torihikisaki_id FROM shop_item_feed f
    JOIN items i ON i.backend_id = f.backend_id AND i.item_id = f.item_id
    WHERE f.torihikisaki_id IS NOT NULL AND f.torihikisaki_id <> 0
      AND (f.backend_id, f.torihikisaki_id) NOT IN (
          SELECT (backend_id, feed_supplier_id) FROM partner WHERE backend_id IS NOT NULL AND feed_supplier_id IS NOT NULL)
)
SELECT 1 AS level, 'product' AS entity, backend_id, item_id AS external_id FROM items
UNION ALL
SELECT 2, 'supplier', backend_id, torihikisaki_id FROM suppliers
