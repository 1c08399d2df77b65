"""Shop sync: suppliers, products and orders from landed polls into the ledger.

A sync run computes its decisions as DataFrames, then writes a new snapshot
of each master table, the new bindings, the rejects and finally the cursor,
each to a fresh folder under the shared job folder. Nothing is updated in
place, so a reader of the previous snapshot is never disturbed, and the
cursor moves only after everything it covers is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.functions.feedtime import (
    SHOP_TZ, feed_time_to_utc, instant_to_ntz, is_absent, local_date, utc_instant,
)
from orderledger.functions.money import feed_decimal
from orderledger.operators import ids
from orderledger.operators.feed import (
    advance_cursor, bound_products, changed_since, drop_up_to_date, eligible_orders,
    feed_times_to_utc, is_up_to_date, latest_feed_versions, quarantine_feed_records,
)
from orderledger.operators.imports import (
    adopt_products, codes_to_products, ledger_orders, missing_dependencies, order_transitions,
    replay_sync_history,
)
from orderledger.operators.mapping import (
    flatten_order_lines, map_orders, map_products, map_suppliers, rejected_orders,
)
from orderledger.sources.storage import new_folder, write_parquet
from orderledger.sources.tables import Tables

# Suppliers -------------------------------------------------------------------------------

def latest_suppliers(supplier_feed: DataFrame) -> DataFrame:
    """Per shop supplier, its latest landed row; equal landing times keep the greatest name."""
    return supplier_feed.groupBy("backend_id", "torihikisaki_id").agg(
        F.max(F.struct("fetched_at", "torihikisaki_name", "torihikisaki_cd")).alias("m")
    ).select(
        "backend_id", "torihikisaki_id", F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.torihikisaki_name").alias("torihikisaki_name"),
        F.col("m.torihikisaki_cd").alias("torihikisaki_cd"),
    )


def bound_partners(partner: DataFrame) -> DataFrame:
    """Lowest partner id per ``(backend_id, feed_supplier_id)``."""
    return (
        partner.where(F.col("feed_supplier_id").isNotNull() & F.col("backend_id").isNotNull())
        .groupBy("backend_id", F.col("feed_supplier_id").alias("torihikisaki_id"))
        .agg(F.min("id").alias("partner_id"))
    )


def sync_suppliers(supplier_feed: DataFrame, partner: DataFrame) -> DataFrame:
    """Full-refresh decisions: ``reject`` without a code, ``update`` when bound, else ``insert``.

    Columns: ``backend_id, torihikisaki_id, action, partner_id, ref, name, fetched_at``.
    """
    rows = latest_suppliers(supplier_feed).join(bound_partners(partner), ["backend_id", "torihikisaki_id"], "left")
    no_code = F.col("torihikisaki_cd").isNull()
    action = (
        F.when(no_code, F.lit("reject"))
        .when(F.col("partner_id").isNotNull(), F.lit("update"))
        .otherwise(F.lit("insert"))
    )
    return rows.select(
        "backend_id", "torihikisaki_id", action.alias("action"),
        F.when(~no_code, F.col("partner_id")).alias("partner_id"),
        F.when(~no_code, F.concat("torihikisaki_cd", F.lit("_P"))).alias("ref"),
        F.when(~no_code, F.col("torihikisaki_name")).alias("name"),
        "fetched_at",
    )


def replace_rows(table: DataFrame, changed: DataFrame) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same id, and its new ones."""
    return table.join(changed.select("id"), "id", "left_anti").select(*table.columns).unionByName(changed)


def apply_supplier_sync(actions: DataFrame, partner: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New partner snapshot, bindings of inserted partners, and rejects."""
    changed, bindings, rejects = supplier_changes(actions, partner)
    return replace_rows(partner, changed), bindings, rejects


def supplier_changes(actions: DataFrame, partner: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Changed and new partners, bindings of inserted partners, and rejects.

    Bound partners take the incoming ref and name and become suppliers that
    are not customers; new suppliers get ids derived from their shop key.
    Partners absent from the feed are kept unchanged; none is deleted.
    """
    synced = instant_to_ntz("fetched_at")
    updates = actions.where(F.col("action") == "update").select(
        F.col("partner_id").alias("id"), F.col("ref").alias("u_ref"), F.col("name").alias("u_name"),
        synced.alias("u_synced_at"),
    )
    kept = partner.join(updates, "id").select(
        "id", F.col("u_ref").alias("ref"), F.col("u_name").alias("name"), F.lit(True).alias("is_supplier"),
        F.lit(False).alias("is_customer"), "feed_supplier_id", "backend_id", F.col("u_synced_at").alias("synced_at"),
    )
    inserts = actions.where(F.col("action") == "insert").select(
        ids.derived_id(ids.PARTNER, "backend_id", "torihikisaki_id").alias("id"), "ref", "name",
        F.lit(True).alias("is_supplier"), F.lit(False).alias("is_customer"),
        F.col("torihikisaki_id").alias("feed_supplier_id"), "backend_id", synced.alias("synced_at"),
    )
    bindings = inserts.select(
        "backend_id", F.lit("supplier").alias("entity"), F.col("feed_supplier_id").cast("string").alias("external_id"),
        F.col("id").alias("internal_id"), "synced_at",
    )
    rejects = actions.where(F.col("action") == "reject").select(
        "backend_id", F.lit("supplier").alias("entity"), F.col("torihikisaki_id").cast("string").alias("external_id"),
        F.lit("no_code").alias("reason"), "fetched_at",
    )
    return kept.unionByName(inserts), bindings, rejects


# Products --------------------------------------------------------------------------------

def sync_products(item_feed: DataFrame, product: DataFrame, backend: DataFrame, partner: DataFrame,
                  tz: str = SHOP_TZ, bindings: DataFrame | None = None) -> DataFrame:
    """Incremental product decisions since each shop's cursor.

    ``reject`` when a price is not a number; ``skip`` when the bound product
    was synced after the record's update; ``update`` when bound; ``adopt``
    when an existing product has the item's code; else ``insert``.
    Columns: ``backend_id, item_id, action, product_id, list_price, cost,
    supplier_missing`` plus the record fields used to apply it.
    """
    changed = changed_since(item_feed, backend, tz)
    latest = changed.groupBy("backend_id", "item_id").agg(
        F.max(F.struct(
            "fetched_at", "teika", "update_date", "regist_date", "shire_price", "item_cd", "item_name",
            "torihikisaki_id",
        )).alias("m")
    ).select("backend_id", "item_id", "m.*")
    bound = bound_products(product, bindings)
    suppliers = bound_partners(partner).select("backend_id", "torihikisaki_id", F.lit(True).alias("_has_supplier"))
    rows = (
        latest.join(bound, ["backend_id", "item_id"], "left")
        .join(codes_to_products(product), "item_cd", "left")
        .join(suppliers, ["backend_id", "torihikisaki_id"], "left")
    )
    list_price, cost = feed_decimal("teika"), feed_decimal("shire_price")
    bad_price = list_price.isNull() | cost.isNull()
    bound_now = F.col("product_id").isNotNull()
    action = (
        F.when(bad_price, F.lit("reject"))
        .when(bound_now & is_up_to_date(tz), F.lit("skip"))
        .when(bound_now, F.lit("update"))
        .when(F.col("adopted_product_id").isNotNull(), F.lit("adopt"))
        .otherwise(F.lit("insert"))
    )
    return rows.select(
        "backend_id", "item_id", action.alias("action"),
        F.coalesce("product_id", "adopted_product_id").alias("product_id"),
        F.when(~bad_price, list_price).alias("list_price"),
        F.when(~bad_price, cost).alias("cost"),
        ((F.coalesce(F.col("torihikisaki_id"), F.lit(0)) != 0) & F.col("_has_supplier").isNull()).alias(
            "supplier_missing"
        ),
        "item_cd", "item_name", "torihikisaki_id", "regist_date", "update_date", "fetched_at",
    )


PRODUCT_ACTION_COLUMNS = ("backend_id", "item_id", "action", "product_id", "list_price", "cost", "supplier_missing")


BUY_ROUTES = ("Buy", "Make To Order")  # routes a new shop product is bought through


def new_product_routes(routes: DataFrame | None) -> DataFrame | None:
    """The route ids set on new products: Buy and Make To Order, only when both exist.

    One row with ``route_ids`` (lowest id per name, in the order above), or
    no row when either route is missing.
    """
    if routes is None:
        return None
    firsts = routes.where(F.col("name").isin(*BUY_ROUTES)).groupBy("name").agg(F.min("id").alias("id"))
    return firsts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct(
            F.when(F.col("name") == BUY_ROUTES[0], F.lit(0)).otherwise(F.lit(1)).alias("o"), "id"
        ))).alias("r"),
    ).where(F.col("n") == len(BUY_ROUTES)).select(F.col("r.id").alias("route_ids"), F.lit(True).alias("_routes"))


def apply_product_sync(actions: DataFrame, product: DataFrame, partner: DataFrame,
                       tz: str = SHOP_TZ, routes: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New product snapshot, bindings of items to products, and rejects."""
    changed, bindings, rejects = product_changes(actions, product, partner, tz, routes)
    return replace_rows(product, changed), bindings, rejects


def product_changes(actions: DataFrame, product: DataFrame, partner: DataFrame,
                    tz: str = SHOP_TZ, routes: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Changed and new products, bindings of items to products, and rejects.

    A product that already names an item keeps it when another item adopts it;
    the other item is found through its binding, so both resolve to the product.
    ``routes`` (``id, name``) gives new products the Buy and Make To Order
    routes when both exist; without it new products get no route.
    """
    synced = instant_to_ntz("fetched_at")
    supplier_of = bound_partners(partner).withColumnRenamed("partner_id", "supplier_partner_id")
    acts = actions.join(supplier_of, ["backend_id", "torihikisaki_id"], "left")
    fields = [
        F.col("item_name").alias("u_name"), F.col("item_cd").alias("u_code"),
        F.col("list_price").alias("u_list_price"), F.col("cost").alias("u_cost"),
        F.when(F.col("torihikisaki_id") != 0, F.col("torihikisaki_id")).alias("u_feed_supplier_id"),
        F.to_date(feed_time_to_utc("regist_date", tz)).alias("u_created_on"),
        F.to_date(feed_time_to_utc("update_date", tz)).alias("u_updated_on"),
        synced.alias("u_synced_at"), F.col("item_id").alias("u_item_id"), F.col("backend_id").alias("u_backend_id"),
    ]
    # One change per product: of the items that share it, the latest landed (then the highest item id) sets its fields.
    rank = F.struct("fetched_at", "item_id")
    changes = (
        acts.where(F.col("action").isin("update", "adopt"))
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.max_by(F.struct(*fields), rank).alias("c"))
        .select("id", "c.*")
    )
    named = F.col("feed_item_id").isNotNull() & F.col("backend_id").isNotNull()
    new = {c: F.col(f"u_{c}").alias(c) for c in ("name", "feed_supplier_id", "list_price", "cost", "synced_at", "created_on", "updated_on")}
    kept = product.join(changes, "id").select(
        "id", "template_id", new["name"], F.col("u_code").alias("default_code"),
        F.when(named, F.col("feed_item_id")).otherwise(F.col("u_item_id")).alias("feed_item_id"), new["feed_supplier_id"],
        "uom_id", new["list_price"], new["cost"], F.lit("delivery").alias("invoice_policy"), "route_ids", "tax_percents", "seller_ids",
        F.when(named, F.col("backend_id")).otherwise(F.col("u_backend_id")).alias("backend_id"),
        new["synced_at"], new["created_on"], new["updated_on"],
    )
    inserted = acts.where(F.col("action") == "insert").select(
        ids.derived_id(ids.PRODUCT, "backend_id", "item_id").alias("id"),
        ids.derived_id(ids.TEMPLATE, "backend_id", "item_id").alias("template_id"),
        F.col("item_name").alias("name"), F.col("item_cd").alias("default_code"),
        F.col("item_id").alias("feed_item_id"),
        F.when(F.col("torihikisaki_id") != 0, F.col("torihikisaki_id")).alias("feed_supplier_id"),
        F.lit(1).cast("long").alias("uom_id"), "list_price", "cost", F.lit("delivery").alias("invoice_policy"),
        F.array().cast("array<bigint>").alias("route_ids"),
        F.array().cast("array<decimal(9,4)>").alias("tax_percents"),
        F.when(
            F.col("supplier_partner_id").isNotNull(),
            F.array(F.struct(
                ids.derived_id(ids.SUPPLIER_PRICE, "backend_id", "item_id").alias("id"),
                F.col("supplier_partner_id").alias("supplier_id"), F.lit(None).cast("int").alias("sequence"),
                F.lit(None).cast("string").alias("product_code"), F.col("cost").alias("price"),
            )),
        ).otherwise(F.array().cast(product.schema["seller_ids"].dataType)).alias("seller_ids"),
        "backend_id", synced.alias("synced_at"),
        F.to_date(feed_time_to_utc("regist_date", tz)).alias("created_on"),
        F.to_date(feed_time_to_utc("update_date", tz)).alias("updated_on"),
    )
    route_row = new_product_routes(routes)
    if route_row is not None:
        # A single row at most (one per route set), so this join adds no rows.
        inserted = inserted.drop("route_ids").withColumn("_routes", F.lit(True)).join(
            F.broadcast(route_row), "_routes", "left"
        ).drop("_routes").withColumn(
            "route_ids", F.coalesce("route_ids", F.array().cast("array<bigint>"))
        ).select(*kept.columns)
    bindings = acts.where(F.col("action").isin("insert", "adopt")).select(
        "backend_id", F.lit("product").alias("entity"), F.col("item_id").cast("string").alias("external_id"),
        F.coalesce("product_id", ids.derived_id(ids.PRODUCT, "backend_id", "item_id")).alias("internal_id"),
        synced.alias("synced_at"),
    )
    rejects = acts.where(F.col("action") == "reject").select(
        "backend_id", F.lit("product").alias("entity"), F.col("item_id").cast("string").alias("external_id"),
        F.lit("bad_price").alias("reason"), "fetched_at",
    )
    return kept.unionByName(inserted), bindings, rejects


def further_items(bindings: DataFrame) -> DataFrame:
    """The product bindings of a sync as the table ``bindings`` that later syncs look items up in."""
    return bindings.where(F.col("entity") == "product").select(
        "backend_id", F.col("external_id").cast("long").alias("item_id"), F.col("internal_id").alias("product_id"), "synced_at")


@dataclass
class SyncOutput:
    """Folders a sync run wrote, and the decisions read back from the written table."""

    folder: str
    decisions: DataFrame


def _write_all(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<table>``, in order; a cursor comes last."""
    for key, df in tables.items():
        write_parquet(df, f"{folder}/{key}")


def write_supplier_sync(t: Tables, base: str | None = None) -> SyncOutput:
    """Decisions first, then everything that follows from them, read back from there."""
    folder = new_folder(t.spark, "sync_suppliers", base)
    actions = write_parquet(sync_suppliers(t.shop_supplier_feed, t.partner), f"{folder}/actions")
    snapshot, bindings, rejects = apply_supplier_sync(actions, t.partner)
    _write_all({"partner": snapshot, "bindings": bindings, "rejects": rejects}, folder)
    return SyncOutput(folder, actions)


def write_product_sync(t: Tables, base: str | None = None) -> SyncOutput:
    """Suppliers first (so new products find them), then products, then the product cursor."""
    suppliers = write_supplier_sync(t, base)
    partner_now = t.spark.read.parquet(f"{suppliers.folder}/partner")
    folder = new_folder(t.spark, "sync_products", base)
    actions = write_parquet(sync_products(t.shop_item_feed, t.product, t.shop_backend, t.partner, bindings=t.bindings), f"{folder}/actions")
    snapshot, bindings, rejects = apply_product_sync(actions, t.product, partner_now, routes=t.route)
    cursor = advance_cursor(t.shop_backend, t.shop_item_feed, t.shop_order_feed.where(F.lit(False))).where(
        F.col("entity") == "products"
    )
    _write_all({"product": snapshot, "bindings": bindings, "rejects": rejects, "cursor": cursor}, folder)
    return SyncOutput(folder, actions)


# Jobs over the tables under one folder -------------------------------------------------

def run_sync_suppliers(spark: SparkSession, root: str) -> DataFrame:
    out = write_supplier_sync(Tables(spark, root))
    return out.decisions.select("backend_id", "torihikisaki_id", "action", "partner_id", "ref", "name")


def run_sync_products(spark: SparkSession, root: str) -> DataFrame:
    out = write_product_sync(Tables(spark, root))
    return out.decisions.select(*PRODUCT_ACTION_COLUMNS)


def run_eligible_orders(spark: SparkSession, root: str) -> DataFrame:
    return eligible_orders(Tables(spark, root).shop_order_feed).select("order_no", "backend_id", "fetched_at")


def run_changed_since(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changed_since(t.shop_item_feed, t.shop_backend).select(
        "item_id", "backend_id", "fetched_at", "regist_date", "update_date"
    )


def run_drop_up_to_date(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drop_up_to_date(t.shop_item_feed, t.product).select("item_id", "backend_id", "fetched_at", "update_date")


def run_feed_time_to_utc(spark: SparkSession, root: str) -> DataFrame:
    return feed_times_to_utc(Tables(spark, root).shop_order_feed)


def run_latest_feed_versions(spark: SparkSession, root: str) -> DataFrame:
    return latest_feed_versions(Tables(spark, root).shop_order_feed)


def run_map_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return map_suppliers(Tables(spark, root).shop_supplier_feed)


def run_map_products(spark: SparkSession, root: str) -> DataFrame:
    return map_products(Tables(spark, root).shop_item_feed)


def run_map_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return map_orders(t.shop_order_feed, t.shop_backend, t.journal)


def run_flatten_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of each order's latest version; rejected orders are also written as rejects."""
    t = Tables(spark, root)
    lines = write_parquet(flatten_order_lines(t.shop_order_feed, t.product), new_folder(spark, "order_lines"))
    write_parquet(rejected_orders(lines), new_folder(spark, "order_line_rejects"))
    return lines.select(
        "backend_id", "order_no", "pos", "order_d_no", "product_id", "name", "quantity", "price_unit", "rejected"
    )


def run_missing_dependencies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_dependencies(t.shop_order_feed, t.shop_item_feed, t.product, t.partner)


def run_adopt_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adopt_products(t.shop_item_feed, t.product)


def run_order_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_transitions(t.shop_order_feed, t.sale_order)


def run_quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records, written beside the accepted ones, then read back."""
    t = Tables(spark, root)
    quarantined = quarantine_feed_records(t.shop_supplier_feed, t.shop_order_feed, t.shop_item_feed, t.product)
    folder = new_folder(spark, "feed_quarantine")
    out = write_parquet(quarantined, f"{folder}/quarantine")
    accepted = t.shop_order_feed.join(
        quarantined.where(F.col("entity") == "order").select(
            "backend_id", F.col("external_id").cast("long").alias("order_no"), "fetched_at"
        ),
        ["backend_id", "order_no", "fetched_at"], "left_anti",
    )
    write_parquet(accepted, f"{folder}/accepted_orders")
    return out


def run_advance_cursor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return advance_cursor(t.shop_backend, t.shop_item_feed, t.shop_order_feed)


def approx_daily_distinct_items(order_feed: DataFrame, tz: str = SHOP_TZ, lg_k: int = 14) -> DataFrame:
    """Approximate distinct items ordered per local day, from mergeable HLL sketches.

    Each day keeps a fixed-size sketch (``2**lg_k`` buckets) instead of its
    set of items; small days stay exact because the sketch holds the item
    hashes themselves until it fills.
    """
    rows = eligible_orders(order_feed).where(F.col("order_details").isNotNull()).select(
        local_date(feed_time_to_utc("regist_date", tz), tz).alias("day"),
        F.explode("order_details.item_id").alias("item_id"),
    ).where(F.col("day").isNotNull() & F.col("item_id").isNotNull())
    return rows.groupBy("day").agg(F.hll_sketch_agg("item_id", lg_k).alias("s")).select(
        "day", F.hll_sketch_estimate("s").alias("distinct_items")
    )


def run_approx_daily_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_items(Tables(spark, root).shop_order_feed)


def feed_ledger_drift(order_feed: DataFrame, sale_order: DataFrame, before: str) -> DataFrame:
    """Shop orders whose latest state before ``before`` (UTC) disagrees with the ledger."""
    latest = eligible_orders(order_feed).where(F.col("fetched_at") < utc_instant(before)).groupBy(
        "backend_id", "order_no"
    ).agg(F.max_by(~is_absent("cancel_date"), "fetched_at").alias("shop_cancelled"))
    rows = latest.withColumn("order_key", F.col("order_no").cast("string")).join(
        ledger_orders(sale_order), ["backend_id", "order_key"], "left"
    )
    issue = (
        F.when(F.col("sale_order_id").isNull(), F.lit("missing"))
        .when(F.col("shop_cancelled") & ~F.col("ledger_cancelled"), F.lit("cancel_not_applied"))
        .when(F.col("ledger_cancelled") & ~F.col("shop_cancelled"), F.lit("cancel_unknown_to_shop"))
    )
    return rows.select("backend_id", "order_no", issue.alias("issue")).where(F.col("issue").isNotNull())


def run_feed_ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the feed landed before the ledger snapshot (2025-10-01 00:00 UTC)."""
    t = Tables(spark, root)
    return feed_ledger_drift(t.shop_order_feed, t.sale_order, "2025-10-01")


def run_replay_sync_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily batches landed since the ledger snapshot (2025-10-01 00:00 UTC)."""
    t = Tables(spark, root)
    return replay_sync_history(t.shop_order_feed, t.sale_order, "2025-10-01")
