-- Full-refresh supplier decisions: reject without a code, update when bound, else insert.
WITH latest AS (
    SELECT backend_id, torihikisaki_id,
           arg_max_null(torihikisaki_cd, (fetched_at, torihikisaki_name IS NOT NULL, torihikisaki_name, torihikisaki_cd IS NOT NULL, torihikisaki_cd)) AS cd,
           arg_max_null(torihikisaki_name, (fetched_at, torihikisaki_name IS NOT NULL, torihikisaki_name, torihikisaki_cd IS NOT NULL, torihikisaki_cd)) AS name
    FROM shop_supplier_feed GROUP BY 1, 2
),
bound AS (
    SELECT backend_id, feed_supplier_id, min(id) AS partner_id FROM partner
    WHERE backend_id IS NOT NULL AND feed_supplier_id IS NOT NULL GROUP BY 1, 2
)
SELECT l.backend_id, l.torihikisaki_id,
       CASE WHEN cd IS NULL THEN 'reject' WHEN b.partner_id IS NOT NULL THEN 'update' ELSE 'insert' END AS action,
       CASE WHEN cd IS NOT NULL THEN b.partner_id END AS partner_id,
       CASE WHEN cd IS NOT NULL THEN cd || '_P' END AS ref,
       CASE WHEN cd IS NOT NULL THEN l.name END AS name
FROM latest l LEFT JOIN bound b ON b.backend_id = l.backend_id AND b.feed_supplier_id = l.torihikisaki_id
