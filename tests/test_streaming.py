"""Streams give the batch result whatever the batch split, and survive a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import rows_of_spark
from orderledger.sources.tables import Tables
from orderledger.streaming import late_orders


def land(src: str, table: str, folder: str, parts: int, first: int | None = None) -> None:
    """Split a landed table into ``parts`` files in poll order; copy the first ``first`` of them."""
    data = pq.read_table(f"{src}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [("fetched_at", "ascending")]))
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if first is None else first):
        pq.write_table(data.slice(i * size, size), f"{folder}/{table}-{i:03d}.parquet")


def same(a, b):
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b.select(*cols), cols)


def test_each_late_order_is_released_once(spark, odd, tmp_path):
    t, feeds = Tables(spark, odd), ("shop_item_feed", "shop_order_feed")
    landing = {f: str(tmp_path / f) for f in feeds}

    def run(name: str, orders: int, items: int):
        land(odd, "shop_order_feed", landing["shop_order_feed"], parts=4, first=orders)
        land(odd, "shop_item_feed", landing["shop_item_feed"], parts=3, first=items)
        return late_orders.stream_late_orders(spark, landing, t, str(tmp_path / name))

    first = run("out", 2, 1)
    final = run("out", 4, 3)
    assert (first.number, final.number) == (0, 1) and run("out", 4, 3).number == 1
    released = [(r.backend_id, r.order_no) for r in final.read("released", late_orders.RELEASED).collect()]
    ready = late_orders.run_stream_late_orders(spark, odd)
    assert len(released) == len(set(released)) and set(released) == {
        (r.backend_id, r.order_no) for r in ready.where("ready_at IS NOT NULL").collect()}
    same(late_orders.order_readiness(final.read("orders", late_orders.ORDERS), final.read("items", late_orders.ITEMS), t.product, t.sale_order), ready)
