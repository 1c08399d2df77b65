"""Feed → order sync → ledger → reports reproduces the shop's orders. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from builders import d, table, utc
from orderledger.plans.order_sync import sync_orders
from orderledger.sources.tables import SCHEMAS, Tables

LEDGER = ("sale_order", "purchase_order", "stock_move", "invoice")


def write(spark, folder, name, df):
    df.write.parquet(f"{folder}/{name}.parquet")


def base_tables(spark):
    seller = dict(id=1, supplier_id=4, sequence=1, product_code="V5", price=d(1200))
    return {
        "shop_backend": [dict(id=1, name="Main", tz="Asia/Tokyo", sale_partner_id=1, coupon_product_id=1,
                              workflow_name="Automatic")],
        "route": [dict(id=4, name="Buy"), dict(id=5, name="Make To Order")],
        "journal": [dict(id=1, name="Card", code="C", company_id=1, feed_payment_type="credit_card"),
                    dict(id=2, name="Slip", code="S", company_id=1, feed_payment_type="payment_slip")],
        "partner": [dict(id=1, ref="SHOP1", name="Web Store", is_supplier=False, is_customer=True),
                    dict(id=4, ref="S7_P", name="Roaster", is_supplier=True, is_customer=False, feed_supplier_id=7,
                         backend_id=1)],
        "product": [
            dict(id=1, template_id=101, name="Coupon", uom_id=1, list_price=d(0), cost=d(0), invoice_policy="order",
                 tax_percents=[d(10)], seller_ids=[]),
            dict(id=10, template_id=20, name="Coffee", default_code="C5", feed_item_id=5, feed_supplier_id=7, backend_id=1,
                 uom_id=1, list_price=d(1980), cost=d(1200), invoice_policy="delivery", tax_percents=[d(10)],
                 seller_ids=[seller]),
            dict(id=11, template_id=21, name="Tea", default_code="T6", feed_item_id=6, feed_supplier_id=7, backend_id=1,
                 uom_id=1, list_price=d(500), cost=d(300), invoice_policy="delivery", tax_percents=[d(8)], seller_ids=[]),
        ],
        "shop_supplier_feed": [dict(torihikisaki_id=7, torihikisaki_cd="S7", torihikisaki_name="Roaster", backend_id=1,
                                    fetched_at=utc("2024-01-01 00:00:00"))],
        "shop_item_feed": [dict(item_id=5, backend_id=1, fetched_at=utc("2024-01-01 00:00:00")),
                           dict(item_id=6, backend_id=1, fetched_at=utc("2024-01-01 00:00:00"))],
        "payment": [],
    }


def order(no, fetched, details, cancel=None, coupon=None):
    return dict(order_no=no, backend_id=1, fetched_at=utc(fetched), order_disp_no=f"{no:010d}", kessai_id=61,
                send_date="2024-02-01 10:00:00", cancel_date=cancel, regist_date="2024-01-31 09:00:00",
                free_item1="ship", coupon_waribiki=coupon,
                order_details=[dict(order_d_no=no * 10 + i, item_id=item, item_name=f"item {item}", quantity=str(q),
                                    teika=str(p), shire_price=str(c)) for i, (item, q, p, c) in enumerate(details)])


def test_order_waits_for_its_item(spark, tmp_path):
    fixed = base_tables(spark)
    fixed["shop_backend"][0]["orders_fetched_at"] = dt.datetime(2024, 3, 1)
    t = Tables(spark, "")
    for name, rows in fixed.items():
        t.override(name, table(spark, name, rows))
    for name in LEDGER:
        t.override(name, spark.createDataFrame([], SCHEMAS[name]))
    landed = [order(400, "2024-03-02 00:00:00", [(9, 1, 300, 100)]), order(500, "2024-03-02 00:00:00", [])]
    for row in landed:
        row["regist_date"] = "2024-03-01 12:00:00"
    landed[1]["order_details"] = None
    t.override("shop_order_feed", table(spark, "shop_order_feed", landed))
    out, summary = sync_orders(t, base=str(tmp_path))
    assert {(r.order_no, r.transition, r.sale_order_id) for r in summary.collect()} == {
        (400, "rejected", None), (500, "rejected", None)}
    rejects = spark.read.parquet(f"{out}/rejects")

    item = dict(item_id=9, item_cd="N9", item_name="New", teika="300", shire_price="100", torihikisaki_id=8, backend_id=1,
                regist_date="2024-01-01 09:00:00", fetched_at=utc("2024-03-20 00:00:00"))
    supplier = dict(torihikisaki_id=8, torihikisaki_cd="S8", torihikisaki_name="Mill", backend_id=1, fetched_at=utc("2024-03-20 00:00:00"))
    fixed["shop_backend"][0]["orders_fetched_at"] = dt.datetime(2024, 3, 19)
    later = t.replaced(
        shop_item_feed=table(spark, "shop_item_feed", [item]), shop_supplier_feed=table(spark, "shop_supplier_feed", [supplier]),
        shop_backend=table(spark, "shop_backend", fixed["shop_backend"]))
    found = {r.order_no: r for r in sync_orders(later, base=str(tmp_path), retry=rejects)[1].collect()}
    assert (found[400].transition, found[400].lines, found[400].purchases) == ("insert", 1, 1)
    assert found[500].transition == "rejected"


def test_sync_from_landed_pages(spark, tmp_path):
    import json

    from orderledger.plans.shop_sync import write_product_sync, write_supplier_sync
    from orderledger.sources.feeds import tables_with_pages

    fixed = base_tables(spark)
    ledger = str(tmp_path / "ledger")
    for t, rows in fixed.items():
        if not t.startswith("shop_") or t == "shop_backend":
            write(spark, ledger, t, table(spark, t, rows))
    for t in LEDGER:
        write(spark, ledger, t, spark.createDataFrame([], SCHEMAS[t]))
    # Made-up landed pages of the shop API, one page per entity.
    pages = tmp_path / "pages"
    stamp = {"backend_id": "1", "fetched_at": "2024-02-01T00:00:00Z"}
    for folder, records in {
        "suppliers": [{"TORIHIKISAKI_ID": "7", "TORIHIKISAKI_CD": "S7", "TORIHIKISAKI_NAME": "Roaster"},
                      {"TORIHIKISAKI_ID": "8", "TORIHIKISAKI_CD": "S8", "TORIHIKISAKI_NAME": "Mill"}],
        "items": [{"ITEM_ID": "5", "ITEM_CD": "C5", "ITEM_NAME": "Coffee", "TEIKA": "2000", "SHIRE_PRICE": "1250",
                   "TORIHIKISAKI_ID": "7", "REGIST_DATE": "2024-01-31 09:00:00", "UPDATE_DATE": "2024-01-31 10:00:00"},
                  {"ITEM_ID": "9", "ITEM_CD": "N9", "ITEM_NAME": "New", "TEIKA": "300", "SHIRE_PRICE": "100",
                   "TORIHIKISAKI_ID": "8", "REGIST_DATE": "2024-01-31 09:00:00", "UPDATE_DATE": None}],
        "orders": [{"ORDER_NO": "100", "ORDER_DISP_NO": "0000000100", "KESSAI_ID": "61",
                    "SEND_DATE": "2024-02-01 10:00:00", "REGIST_DATE": "2024-01-31 09:00:00", "FREE_ITEM1": "ship",
                    "order_details": [{"ORDER_D_NO": "1", "ITEM_ID": "5", "QUANTITY": "2", "TEIKA": "2000",
                                       "SHIRE_PRICE": "1250"}]}],
    }.items():
        (pages / folder).mkdir(parents=True)
        (pages / folder / "page-0001.json").write_text(json.dumps([dict(r, **stamp) for r in records]))
    t = tables_with_pages(spark, ledger, str(pages))
    suppliers = {r.torihikisaki_id: r.action for r in write_supplier_sync(t, str(tmp_path / "work")).decisions.collect()}
    assert suppliers == {7: "update", 8: "insert"}
    products = {r.item_id: (r.action, r.list_price, r.supplier_missing)
                for r in write_product_sync(t, str(tmp_path / "work")).decisions.collect()}
    assert products == {5: ("update", d(2000), False), 9: ("insert", d(300), True)}
    _, summary = sync_orders(t, base=str(tmp_path / "work"))
    assert [(r.order_no, r.transition, r.lines, r.purchases) for r in summary.collect()] == [(100, "insert", 1, 1)]
