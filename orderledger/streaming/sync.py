"""The shop sync as one stream: each micro-batch of landed polls changes the ledger exactly once.

Supplier, item and order polls are read as one stream, so a micro-batch has
one number for all of them. Its changes to every ledger table become visible
together, as one version with that number. A batch that is delivered again
after a failure finds its version published and does nothing. Orders whose
items or details have not landed yet stay in the state and are tried again
with every later batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ
from orderledger.plans.order_sync import sync_orders
from orderledger.plans.shop_sync import (
    further_items, product_changes, supplier_changes, sync_products, sync_suppliers,
)
from orderledger.sources.storage import new_folder, write_parquet
from orderledger.sources.tables import BINDINGS, SCHEMAS, Tables
from orderledger.sources.versions import Change, Version, VersionedTables
from orderledger.streaming.feeds import landed_stream, process_available

FEEDS = {"supplier": "shop_supplier_feed", "item": "shop_item_feed", "order": "shop_order_feed"}
CHANGING = ("partner", "product", "sale_order")
GROWING = ("purchase_order", "stock_move", "invoice")
REJECTS = "backend_id bigint, entity string, external_id string, reason string"
DECISIONS = "version bigint, entity string, backend_id bigint, external_id string, action string"


def landed_polls(spark: SparkSession, landing: dict[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """One stream of all polls, by the folder of each feed: ``entity`` and the landed row in the column of that name."""
    streams = [
        landed_stream(spark, landing[table], table, files_per_trigger=files_per_trigger).select(
            F.lit(entity).alias("entity"), F.struct(*SCHEMAS[table].names).alias(entity))
        for entity, table in FEEDS.items() if table in landing]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def landed_under(root: str) -> dict[str, str]:
    """Where the feeds lie in a folder of tables; the pattern takes a single file as well as a folder of part files."""
    return {table: f"{root}/{table}.parquet*" for table in FEEDS.values()}


def start_ledger(store: VersionedTables, ledger: Tables) -> Version:
    """The first version, from the tables of ``ledger``; those that only grow are used where they lie."""
    change = store.change(-1)
    for name in CHANGING:
        change.upsert(name, getattr(ledger, name), ["id"])
    for name in GROWING:
        path = ledger.path_of(name)
        if path:
            change.use(name, path)
        else:
            change.append(name, getattr(ledger, name))
    return store.publish(change)


def ledger_of(version: Version, fixed: Tables) -> Tables:
    """The tables of a version, with those of ``fixed`` that the sync never changes."""
    tables = {name: version.read(name, SCHEMAS[name]) for name in (*CHANGING, *GROWING, *FEEDS.values())}
    return fixed.replaced(**tables, bindings=version.read("bindings", BINDINGS))


def latest_rows(rows: DataFrame, key: list[str], ties: list[str]) -> DataFrame:
    """The latest landed row of each shop record; among rows landed together, the greatest by ``ties``."""
    others = [c for c in rows.columns if c not in (*key, "fetched_at", *ties)]
    return rows.groupBy(*key).agg(F.max(F.struct("fetched_at", *ties, *others)).alias("m")).select(*key, "m.*").select(*rows.columns)


class PollBatch:
    """The changes that one micro-batch of landed polls makes to the ledger."""

    def __init__(self, change: Change, fixed: Tables, tz: str = SHOP_TZ):
        self.change, self.fixed, self.tz = change, fixed, tz
        self.folder = new_folder(change.spark, f"batch-{change.number}", change.folder)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{self.folder}/{name}")

    def decided(self, entity: str, rows: DataFrame, key: str, action: str) -> None:
        self.change.append("decisions", rows.select(
            F.lit(self.change.number).cast("bigint").alias("version"), F.lit(entity).alias("entity"), "backend_id",
            F.col(key).cast("string").alias("external_id"), F.col(action).alias("action")))

    def newest(self, table: str, landed: DataFrame, key: list[str], ties: list[str]) -> DataFrame:
        """Of each record in ``landed`` the latest row that ever landed, which is kept: polls may land late."""
        known = self.change.read(table, SCHEMAS[table]).join(landed.select(*key), key, "left_semi")
        rows = self.store(table, latest_rows(known.select(*landed.columns).unionByName(landed), key, ties))
        self.change.upsert(table, rows, key)
        return rows

    def suppliers(self, landed: DataFrame) -> None:
        if landed.isEmpty():
            return
        rows, partner = self.newest("shop_supplier_feed", landed, ["backend_id", "torihikisaki_id"], ["torihikisaki_name"]), ledger_of(self.change, self.fixed).partner
        actions = self.store("supplier_actions", sync_suppliers(rows, partner))
        self.change.upsert("partner", self.store("partner", supplier_changes(actions, partner)[0]), ["id"])
        self.decided("supplier", actions, "torihikisaki_id", "action")

    def items(self, landed: DataFrame) -> None:
        if landed.isEmpty():
            return
        rows, t = self.newest("shop_item_feed", landed, ["backend_id", "item_id"], ["teika", "update_date"]), ledger_of(self.change, self.fixed)
        actions = self.store("item_actions", sync_products(rows, t.product, t.shop_backend, t.partner, self.tz, t.bindings))
        changed, bindings, _ = product_changes(actions, t.product, t.partner, self.tz, t.route)
        self.change.upsert("product", self.store("product", changed), ["id"])
        self.change.append("bindings", further_items(bindings))
        self.decided("product", actions, "item_id", "action")

    def orders(self, landed: DataFrame) -> None:
        """Import the landed orders and those that still wait for an item or their details."""
        t, key = ledger_of(self.change, self.fixed), ["backend_id", "order_no"]
        feed = self.store("shop_order_feed", t.shop_order_feed.unionByName(landed))
        if feed.isEmpty():
            return
        spark = self.change.spark
        waiting = self.change.read("rejects", REJECTS)
        folder, summary = sync_orders(t.replaced(shop_order_feed=feed), self.tz, self.folder, waiting)

        def written(name: str, table: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{name}")

        for name in ("partner", "product"):
            self.change.upsert(name, written(f"ledger/{name}", name), ["id"])
        self.change.append("bindings", spark.read.schema(BINDINGS).parquet(f"{folder}/ledger/bindings"))
        self.change.upsert("sale_order", written("ledger/sale_order", "sale_order").unionByName(
            written("ledger/sale_order_cancellations", "sale_order")), ["id"])
        self.change.append("purchase_order", written("ledger/purchase_order", "purchase_order"))
        self.change.append("stock_move", written("ledger/stock_move", "stock_move").unionByName(written("ledger/stock_move_returns", "stock_move")))
        self.change.append("invoice", written("ledger/invoice", "invoice").unionByName(written("ledger/invoice_refunds", "invoice")))
        rejects = spark.read.schema(REJECTS).parquet(f"{folder}/rejects")
        self.change.replace("rejects", rejects)
        self.change.replace("shop_order_feed", feed.join(
            rejects.select("backend_id", F.col("external_id").cast("long").alias("order_no")), key, "left_semi").select(*feed.columns))
        self.decided("order", summary, "order_no", "transition")


def stream_sync(spark: SparkSession, landing: dict[str, str], ledger: Tables, folder: str,
                tz: str = SHOP_TZ, files_per_trigger: int | None = None) -> Version:
    """Apply all polls landed since the last run to the ledger kept under ``folder``; returns its newest version.

    ``landing`` names the folder of each feed. The first run starts from ``ledger``. Progress and the ledger's versions
    lie in the same folder, so neither can be ahead of the other. Shops,
    journals and routes are always those of ``ledger``.
    """
    store = VersionedTables(spark, folder)
    if store.current() is None:
        start_ledger(store, ledger)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if store.current().number >= batch_id:
            return  # delivered again after it was published
        batch = PollBatch(store.change(batch_id), ledger, tz)
        polls = batch.store("polls", df)
        for entity, apply in (("supplier", batch.suppliers), ("item", batch.items), ("order", batch.orders)):
            apply(polls.where(F.col("entity") == entity).select(f"{entity}.*"))
        store.publish(batch.change)

    process_available(landed_polls(spark, landing, files_per_trigger), on_batch, f"{folder}/checkpoint")
    return store.current()


def run_stream_sync(spark: SparkSession, root: str) -> DataFrame:
    """What a sync of all landed polls decided for every supplier, item and order; the ledger is written beside it."""
    ledger = stream_sync(spark, landed_under(root), Tables(spark, root), new_folder(spark, "stream_sync"))
    return ledger.read("decisions", DECISIONS)
