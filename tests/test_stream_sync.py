"""The continuous sync changes the ledger once for each poll, however the polls are cut. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import d, table, utc
from compare import rows_of_spark
from orderledger.sources.tables import SCHEMAS, Tables
from orderledger.sources.versions import VersionedTables
from orderledger.streaming.sync import FEEDS, stream_sync
from test_round_trip import LEDGER, base_tables, order


def item(no, fetched, price="300", code=None, supplier=8):
    return dict(item_id=no, item_cd=code or f"N{no}", item_name=f"item {no} at {price}", teika=price, shire_price="100", torihikisaki_id=supplier,
                backend_id=1, regist_date="2024-01-01 09:00:00", update_date=fetched, fetched_at=utc(fetched))


def supplier(no, fetched, name):
    return dict(torihikisaki_id=no, torihikisaki_cd=f"S{no}", torihikisaki_name=name, backend_id=1, fetched_at=utc(fetched))


# Each poll lands one file: its feed and rows.
POLLS = [
    ("shop_supplier_feed", [supplier(8, "2024-02-01 00:00:00", "Mill")]),
    ("shop_item_feed", [item(9, "2024-02-01 00:00:00"), item(5, "2024-02-01 00:00:00", "1980", "C5", 7)]),
    ("shop_order_feed", [order(100, "2024-02-01 00:00:00", [(5, 2, 1980, 1200), (9, 1, 300, 100)]), order(300, "2024-02-01 00:00:00", [(9, 3, 300, 100)]),
                         order(400, "2024-02-01 00:00:00", [(12, 1, 70, 50)]), dict(order(500, "2024-02-01 00:00:00", []), order_details=None)]),
    ("shop_item_feed", [item(9, "2024-02-03 00:00:00", "320"), item(12, "2024-02-03 00:00:00", "70", code="C5", supplier=7)]),
    ("shop_supplier_feed", [supplier(8, "2024-01-20 00:00:00", "Old mill")]),  # lands late
    ("shop_order_feed", [order(300, "2024-02-04 00:00:00", [(9, 3, 300, 100)], cancel="2024-02-03 12:00:00"), order(500, "2024-02-04 00:00:00", [(5, 1, 1980, 1200)]),
                         order(100, "2024-02-04 00:00:00", [(5, 2, 1980, 1200), (9, 1, 300, 100)])]),
]


@pytest.fixture
def ledger(spark):
    t = Tables(spark, "")
    for name, rows in base_tables(spark).items():
        t.override(name, table(spark, name, rows))
    for name in LEDGER:
        t.override(name, spark.createDataFrame([], SCHEMAS[name]))
    return t


def land(spark, folder, polls, start=0):
    for i, (name, rows) in enumerate(polls, start):
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{i}-{name}.parquet")


def test_any_split_of_the_polls_gives_one_ledger(spark, ledger, tmp_path):
    def globbed(name):
        return {t: str(tmp_path / name / f"*-{t}.parquet") for t in FEEDS.values()}

    def sync(name):
        return stream_sync(spark, globbed(name), ledger, str(tmp_path / f"{name}-out"))

    land(spark, str(tmp_path / "whole"), POLLS)
    whole = sync("whole")
    land(spark, str(tmp_path / "split"), POLLS[:3])
    first = sync("split")
    assert {r.external_id for r in first.read("sale_order", SCHEMAS["sale_order"]).collect()} == {"100", "300"}
    assert {r.order_no for r in first.read("shop_order_feed", SCHEMAS["shop_order_feed"]).collect()} == {400, 500}
    land(spark, str(tmp_path / "split"), POLLS[3:], start=3)
    second = sync("split")
    assert (whole.number, first.number, second.number) == (0, 0, 1)
    for name in ("partner", "product", "sale_order", "purchase_order", "stock_move", "invoice"):
        got = [rows_of_spark(v.read(name, SCHEMAS[name]), [c for c in SCHEMAS[name].names if c != "synced_at"]) for v in (whole, second)]
        assert got[0] == got[1], name
    orders = {r.external_id: r for r in second.read("sale_order", SCHEMAS["sale_order"]).collect()}
    assert set(orders) == {"100", "300", "400", "500"} and orders["300"].cancelled
    # Item 12 has the code of item 5's product: both now lead there, and the product still names item 5.
    assert orders["400"].order_line[0].product_id == orders["500"].order_line[0].product_id == 10
    products = {r.id: r for r in second.read("product", SCHEMAS["product"]).collect()}
    assert products[10].feed_item_id == 5
    assert {r.name for r in second.read("partner", SCHEMAS["partner"]).collect()} >= {"Mill"}
    lines = [line.id for r in second.read("stock_move", SCHEMAS["stock_move"]).collect() for line in r.move_lines]
    assert len(lines) == len(set(lines))
    # Nothing new has landed: the next run leaves the version as it is.
    assert sync("split").parts == second.parts


def test_versions_keep_what_readers_hold(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    rows = spark.range(200).selectExpr("id", "id * 2 AS v")
    first = store.change()
    first.upsert("t", rows, ["id"], buckets=8)
    old = store.publish(first)
    second = store.change()
    second.upsert("t", spark.createDataFrame([(3, 0), (900, 1)], "id long, v long"), ["id"], buckets=8)
    changed = {k for k, p in second.parts["t"].items() if old.parts["t"][k] != p}
    assert 1 <= len(changed) <= 2
    assert store.current().number == old.number  # not yet published
    new = store.publish(second)
    assert old.read("t", rows.schema).where("id = 3").first().v == 6
    assert {r.id: r.v for r in new.read("t", rows.schema).collect()} == {i: i * 2 for i in range(200)} | {3: 0, 900: 1}
