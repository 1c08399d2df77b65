"""Supplier and product syncs write consistent snapshots, bindings, rejects and cursors."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderledger.plans.shop_sync import write_product_sync, write_supplier_sync
from orderledger.sources.tables import Tables


def test_supplier_sync_snapshot(spark, odd):
    t = Tables(spark, odd)
    out = write_supplier_sync(t)
    actions = out.decisions
    partner = spark.read.parquet(f"{out.folder}/partner")
    inserts = actions.where(F.col("action") == "insert").count()
    assert partner.count() == t.partner.count() + inserts
    assert partner.select("id").distinct().count() == partner.count()
    updated = actions.where(F.col("action") == "update").select(
        F.col("partner_id").alias("id"), F.col("ref").alias("want_ref"), F.col("name").alias("want_name"))
    mismatched = partner.join(updated, "id").where(
        (F.col("ref") != F.col("want_ref")) | (F.col("name") != F.col("want_name")) | F.col("is_customer")
        | ~F.col("is_supplier"))
    assert updated.count() > 0 and mismatched.count() == 0
    bindings = spark.read.parquet(f"{out.folder}/bindings")
    assert bindings.count() == inserts
    rejects = spark.read.parquet(f"{out.folder}/rejects")
    assert rejects.count() == actions.where(F.col("action") == "reject").count()
    # Partners not in the feed are unchanged.
    untouched = t.partner.join(updated.select("id"), "id", "left_anti")
    assert untouched.exceptAll(partner.join(untouched.select("id"), "id", "left_semi")).count() == 0


def test_product_sync_snapshot_and_cursor(spark, odd):
    t = Tables(spark, odd)
    out = write_product_sync(t)
    actions = out.decisions
    product = spark.read.parquet(f"{out.folder}/product")
    inserts = actions.where(F.col("action") == "insert").count()
    assert product.count() == t.product.count() + inserts
    assert product.select("id").distinct().count() == product.count()
    changed = actions.where(F.col("action").isin("update", "adopt")).select(
        F.col("product_id").alias("id"), F.col("list_price").alias("want_list"), F.col("cost").alias("want_cost"),
        "item_id", "backend_id")
    # Each changed product carries the fields of one of the items that changed it
    # (two items adopting one product by code bind it once).
    matching = product.join(changed, "id").where(
        (F.col("list_price") == F.col("want_list")) & (F.col("cost") == F.col("want_cost"))
        & (F.col("feed_item_id") == F.col("item_id"))).select("id").distinct()
    assert matching.count() == changed.select("id").distinct().count() > 0
    bindings = spark.read.parquet(f"{out.folder}/bindings")
    assert bindings.count() == actions.where(F.col("action").isin("insert", "adopt")).count()
    cursor = {r.backend_id: r.last_fetch for r in spark.read.parquet(f"{out.folder}/cursor").collect()}
    stored = {r.id: r.products_fetched_at for r in t.shop_backend.collect()}
    for backend_id, last in cursor.items():
        assert stored.get(backend_id) is None or last >= stored[backend_id]
