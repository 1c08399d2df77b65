"""Release shop orders for import when their details and items have landed, however late.

Two small tables are the state: what has landed of each order, and since when
each item is known. Every micro-batch of polls changes both and publishes
them as one version, so a restart continues where the last batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.operators.feed import bound_products, is_eligible_order
from orderledger.operators.imports import ledger_orders
from orderledger.operators.skew import skew_split_join
from orderledger.sources.storage import new_folder, write_parquet
from orderledger.sources.tables import Tables
from orderledger.sources.versions import Version, VersionedTables
from orderledger.streaming.feeds import process_available
from orderledger.streaming.sync import landed_polls, landed_under

ORDER, ITEM = ["backend_id", "order_no"], ["backend_id", "item_id"]
LANDED = "array<struct<fetched_at: timestamp, items: array<bigint>>>"
ORDERS = f"backend_id bigint, order_no bigint, listed_at timestamp, landed {LANDED}"
ITEMS = "backend_id bigint, item_id bigint, known_at timestamp"
RELEASED = "backend_id bigint, order_no bigint, version bigint"


def merged_orders(rows: DataFrame) -> DataFrame:
    """One row per order: when it was first listed, and its distinct landed details."""
    return rows.groupBy(*ORDER).agg(
        F.min("listed_at").alias("listed_at"), F.array_distinct(F.flatten(F.collect_set("landed"))).alias("landed"))


def landed_orders(feed: DataFrame) -> DataFrame:
    """What landed order rows add to the state; rows without details only list their order."""
    items = F.array_sort(F.array_distinct("order_details.item_id"))
    detail = F.struct("fetched_at", items.alias("items"))
    return merged_orders(feed.select(
        *ORDER, F.when(is_eligible_order(), F.col("fetched_at")).alias("listed_at"),
        F.when(F.size("order_details") > 0, F.array(detail)).otherwise(F.array().cast(LANDED)).alias("landed")))


def order_readiness(orders: DataFrame, items: DataFrame, product: DataFrame, sale_order: DataFrame) -> DataFrame:
    """``listed_at, ready_at, waits_for`` of each listed order that the ledger does not hold yet.

    Landed details are complete once the order is listed and all their items
    are known; the earliest complete ones make the order ready.
    """
    listed = orders.where("listed_at IS NOT NULL").withColumn("order_key", F.col("order_no").cast("string"))
    waiting = listed.join(ledger_orders(sale_order), ["backend_id", "order_key"], "left_anti")
    lines = waiting.select(*ORDER, "listed_at", F.posexplode("landed").alias("row", "d")).select(
        *ORDER, "row", F.greatest("listed_at", "d.fetched_at").alias("since"), F.explode("d.items").alias("item_id"))
    always = bound_products(product).select(*ITEM, F.lit(True).alias("always"))
    known = items.join(always, ITEM, "full_outer")
    complete = skew_split_join(lines, known, ITEM, "left").groupBy(*ORDER, "row").agg(
        F.max("since").alias("since"),
        F.max(F.when(~F.coalesce("always", F.lit(False)), F.col("known_at"))).alias("last_item"),
        F.bool_and(F.coalesce("always", F.col("known_at").isNotNull())).alias("whole"))
    ready = complete.groupBy(*ORDER).agg(F.min(F.when(F.col("whole"), F.greatest("since", "last_item"))).alias("ready_at"))
    waits = F.when(F.col("ready_at").isNotNull(), "").when(F.size("landed") > 0, "items").otherwise("details")
    return waiting.join(ready, ORDER, "left").select(*ORDER, "listed_at", "ready_at", waits.alias("waits_for"))


def stream_late_orders(spark: SparkSession, landing: dict[str, str], ledger: Tables, folder: str, files_per_trigger: int | None = None) -> Version:
    """Take in all polls landed since the last run; returns the state, with each order in ``released`` once, when it became ready."""
    store = VersionedTables(spark, folder)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        last = store.current()
        if last and last.number >= batch_id:
            return  # delivered again after it was published
        change = store.change(batch_id)
        work = new_folder(spark, f"batch-{batch_id}", folder)
        polls = write_parquet(df, f"{work}/polls")
        orders = landed_orders(polls.where("entity = 'order'").select("order.*"))
        known = change.read("orders", ORDERS).join(orders.select(*ORDER), ORDER, "left_semi").select(*orders.columns)
        change.upsert("orders", write_parquet(merged_orders(known.unionByName(orders)), f"{work}/orders"), ORDER)
        items = polls.where("entity = 'item'").select("item.backend_id", "item.item_id", F.col("item.fetched_at").alias("known_at")).dropna()
        first = items.unionByName(change.read("items", ITEMS).join(items.select(*ITEM), ITEM, "left_semi").select(*items.columns))
        change.upsert("items", write_parquet(first.groupBy(*ITEM).agg(F.min("known_at").alias("known_at")), f"{work}/items"), ITEM)
        waiting = change.read("orders", ORDERS).join(change.read("released", RELEASED), ORDER, "left_anti")
        ready = order_readiness(waiting, change.read("items", ITEMS), ledger.product, ledger.sale_order).where("ready_at IS NOT NULL")
        change.append("released", write_parquet(ready.select(*ORDER, F.lit(batch_id).cast("bigint").alias("version")), f"{work}/released"))
        store.publish(change)

    process_available(landed_polls(spark, landing, files_per_trigger), on_batch, f"{folder}/checkpoint")
    return store.current() or Version(spark, -1, {})


def run_stream_late_orders(spark: SparkSession, root: str) -> DataFrame:
    """When each new order of all landed polls became ready for import, or what it still waits for."""
    t, landing = Tables(spark, root), landed_under(root)
    state = stream_late_orders(spark, {f: landing[f] for f in ("shop_item_feed", "shop_order_feed")}, t, new_folder(spark, "stream_late_orders"))
    return order_readiness(state.read("orders", ORDERS), state.read("items", ITEMS), t.product, t.sale_order)
