"""Import decisions: dependencies to load first, adoption by code, order transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, feed_time_to_utc, instant_to_ntz, is_absent, utc_instant
from orderledger.operators.feed import bound_products, eligible_orders


def _valid_id(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def missing_dependencies(order_feed: DataFrame, item_feed: DataFrame, product: DataFrame,
                         partner: DataFrame, bindings: DataFrame | None = None) -> DataFrame:
    """Unbound items of eligible orders (level 1), then unbound suppliers of those items (level 2).

    Columns: ``level, entity, backend_id, external_id``.
    """
    items = (
        eligible_orders(order_feed)
        .select("backend_id", F.explode("order_details.item_id").alias("item_id"))
        .where(_valid_id("item_id"))
        .distinct()
        .join(
            bound_products(product, bindings), ["backend_id", "item_id"], "left_anti",
        )
    )
    suppliers = (
        item_feed.join(items, ["backend_id", "item_id"], "left_semi")
        .select("backend_id", "torihikisaki_id")
        .where(_valid_id("torihikisaki_id"))
        .distinct()
        .join(
            partner.select("backend_id", F.col("feed_supplier_id").alias("torihikisaki_id")),
            ["backend_id", "torihikisaki_id"], "left_anti",
        )
    )
    return items.select(
        F.lit(1).alias("level"), F.lit("product").alias("entity"), "backend_id",
        F.col("item_id").alias("external_id"),
    ).unionByName(suppliers.select(
        F.lit(2).alias("level"), F.lit("supplier").alias("entity"), "backend_id",
        F.col("torihikisaki_id").alias("external_id"),
    ))


def codes_to_products(product: DataFrame) -> DataFrame:
    """Lowest product id per exact ``default_code``: the product a new binding adopts."""
    return (
        product.where(F.col("default_code").isNotNull())
        .groupBy(F.col("default_code").alias("item_cd"))
        .agg(F.min("id").alias("adopted_product_id"))
    )


def adopt_products(item_feed: DataFrame, product: DataFrame) -> DataFrame:
    """For items with no bound product, the existing product with the same code, if any."""
    latest = item_feed.groupBy("backend_id", "item_id").agg(
        F.max(F.struct("fetched_at", "item_cd")).alias("m")
    ).select("backend_id", "item_id", F.col("m.item_cd").alias("item_cd"))
    unbound = latest.join(
        product.select("backend_id", F.col("feed_item_id").alias("item_id")),
        ["backend_id", "item_id"], "left_anti",
    )
    return unbound.join(codes_to_products(product), "item_cd", "left").select(
        "backend_id", "item_id", "item_cd", "adopted_product_id"
    )


def ledger_orders(sale_order: DataFrame) -> DataFrame:
    """Imported sale orders by shop order: lowest id per ``(backend_id, external_id)``.

    Columns: ``backend_id, order_no, sale_order_id, ledger_cancelled``.
    """
    firsts = (
        sale_order.where(F.col("backend_id").isNotNull() & F.col("external_id").isNotNull())
        .groupBy("backend_id", F.col("external_id").alias("order_key"))
        .agg(F.min("id").alias("sale_order_id"))
    )
    return firsts.join(
        sale_order.select(F.col("id").alias("sale_order_id"), F.col("cancelled").alias("ledger_cancelled")),
        "sale_order_id",
    )


def order_states(order_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Per shop order with an eligible row: its earliest present cancel date as UTC."""
    return eligible_orders(order_feed).groupBy("backend_id", "order_no").agg(
        F.min(feed_time_to_utc("cancel_date", tz)).alias("cancel_date")
    )


def classify(states: DataFrame, sale_order: DataFrame) -> DataFrame:
    """Transition of each shop order against the ledger.

    ``insert`` when the ledger does not know the order; ``already_cancelled``
    when it is cancelled there; ``cancel`` when the shop has a cancel date;
    otherwise ``already_imported``: edits never change an imported order.
    """
    known = ledger_orders(sale_order)
    rows = states.withColumn("order_key", F.col("order_no").cast("string")).join(
        known, ["backend_id", "order_key"], "left"
    )
    transition = (
        F.when(F.col("sale_order_id").isNull(), F.lit("insert"))
        .when(F.col("ledger_cancelled"), F.lit("already_cancelled"))
        .when(F.col("cancel_date").isNotNull(), F.lit("cancel"))
        .otherwise(F.lit("already_imported"))
    )
    return rows.select("backend_id", "order_no", "sale_order_id", transition.alias("transition"), "cancel_date")


def order_transitions(order_feed: DataFrame, sale_order: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Columns: ``backend_id, order_no, sale_order_id, transition, cancel_date``."""
    return classify(order_states(order_feed, tz), sale_order)


def replay_sync_history(order_feed: DataFrame, sale_order: DataFrame, since: str) -> DataFrame:
    """Which orders each daily batch since ``since`` (UTC) inserted or cancelled.

    Batches are the UTC days of ``fetched_at``, applied in order to the ledger
    state. An order's state only ever moves unknown → known → cancelled, so
    the day-by-day replay reduces to two per-order minima: the first day the
    order appears and the first day it carries a cancel date. That makes the
    replay one grouped aggregate, with no sequential pass over the days.
    Columns: ``backend_id, order_no, batch_day, transition``.
    """
    rows = eligible_orders(order_feed).where(F.col("fetched_at") >= utc_instant(since)).withColumn(
        "batch_day", F.to_date(instant_to_ntz("fetched_at"))
    )
    per_order = rows.groupBy("backend_id", "order_no").agg(
        F.min("batch_day").alias("first_day"),
        F.min(F.when(~is_absent("cancel_date"), F.col("batch_day"))).alias("cancel_day"),
    )
    known = ledger_orders(sale_order)
    joined = per_order.withColumn("order_key", F.col("order_no").cast("string")).join(
        known, ["backend_id", "order_key"], "left"
    )
    unknown = F.col("sale_order_id").isNull()
    inserts = joined.where(unknown).select(
        "backend_id", "order_no", F.col("first_day").alias("batch_day"), F.lit("insert").alias("transition")
    )
    cancels = joined.where(
        F.col("cancel_day").isNotNull()
        & ((unknown & (F.col("cancel_day") > F.col("first_day"))) | (~unknown & ~F.col("ledger_cancelled")))
    ).select("backend_id", "order_no", F.col("cancel_day").alias("batch_day"), F.lit("cancel").alias("transition"))
    return inserts.unionByName(cancels)
