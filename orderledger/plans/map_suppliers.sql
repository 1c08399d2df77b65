-- Partner fields of each distinct landed supplier row.
SELECT DISTINCT backend_id, torihikisaki_id, torihikisaki_name AS name, torihikisaki_cd || '_P' AS ref,
       true AS is_company, true AS is_supplier, false AS is_customer
FROM shop_supplier_feed
