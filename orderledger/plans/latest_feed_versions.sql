-- First and last landing, distinct versions and first cancellation of each shop order.
SELECT backend_id, order_no, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT to_json(struct_pack(order_no, backend_id, order_disp_no, kessai_id, send_date, cancel_date,
                                          regist_date, update_date, free_item1, is_teiki_header_flg,
                                          coupon_waribiki, order_details))) AS versions,
       min(fetched_at) FILTER (WHERE NOT (cancel_date IS NULL OR trim(cancel_date) = '' OR regexp_matches(cancel_date, '^0000-00-00 00:00:00(\.0+)?$'))) AS first_cancel_fetched_at
FROM shop_order_feed GROUP BY 1, 2
