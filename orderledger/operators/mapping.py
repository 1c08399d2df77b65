"""Feed records mapped to ledger fields: suppliers, products, orders, order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, feed_time_to_utc
from orderledger.functions.money import feed_decimal
from orderledger.operators.feed import bound_products, is_eligible_order
from orderledger.operators.skew import skew_split_join

CARD_METHOD = 61  # shop payment method id of credit-card orders


def map_suppliers(supplier_feed: DataFrame) -> DataFrame:
    """Partner fields of each distinct landed supplier row; ``ref`` is the code plus ``_P``."""
    return supplier_feed.select(
        "backend_id", "torihikisaki_id", "torihikisaki_cd", "torihikisaki_name"
    ).distinct().select(
        "backend_id", "torihikisaki_id", F.col("torihikisaki_name").alias("name"),
        F.concat(F.col("torihikisaki_cd"), F.lit("_P")).alias("ref"),
        F.lit(True).alias("is_company"), F.lit(True).alias("is_supplier"), F.lit(False).alias("is_customer"),
    )


def product_fields(tz: str = SHOP_TZ) -> list[F.Column]:
    """Product fields of an item row: prices as decimals, dates as UTC calendar dates."""
    return [
        F.col("item_name").alias("name"), F.col("item_cd").alias("default_code"),
        feed_decimal("teika").alias("list_price"), feed_decimal("shire_price").alias("cost"),
        F.when(F.col("torihikisaki_id") != 0, F.col("torihikisaki_id")).alias("supplier_ext"),
        F.to_date(feed_time_to_utc("regist_date", tz)).alias("created_on"),
        F.to_date(feed_time_to_utc("update_date", tz)).alias("updated_on"),
        F.lit("delivery").alias("invoice_policy"),
    ]


def map_products(item_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Product fields of each distinct landed item row (landing time ignored)."""
    content = [c for c in item_feed.columns if c != "fetched_at"]
    return item_feed.select(*content).distinct().select("backend_id", "item_id", *product_fields(tz))


def journal_routes(journal: DataFrame) -> DataFrame:
    """The journal each payment route books to: lowest id per ``feed_payment_type``."""
    return (
        journal.where(F.col("feed_payment_type").isin("credit_card", "payment_slip"))
        .groupBy(F.col("feed_payment_type").alias("route"))
        .agg(F.min("id").alias("journal_id"))
    )


def route_of(kessai_id: str = "kessai_id") -> F.Column:
    """Card orders go to the card journal; any other method, NULL included, to payment slips."""
    return F.when(F.col(kessai_id) == CARD_METHOD, F.lit("credit_card")).otherwise(F.lit("payment_slip"))


def map_orders(order_feed: DataFrame, backend: DataFrame, journal: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Sale order header fields of each distinct eligible landed order version."""
    content = [c for c in order_feed.columns if c != "fetched_at"]
    rows = order_feed.where(is_eligible_order()).select(*content).distinct()
    shops = backend.select(F.col("id").alias("backend_id"), F.col("sale_partner_id").alias("partner_id"))
    cancel = feed_time_to_utc("cancel_date", tz)
    return (
        rows.withColumn("route", route_of())
        .join(shops, "backend_id", "left")
        .join(journal_routes(journal), "route", "left")
        .select(
            "backend_id", "order_no", F.col("order_disp_no").alias("name"), "partner_id", "journal_id",
            feed_time_to_utc("regist_date", tz).alias("date_order"),
            feed_time_to_utc("send_date", tz).alias("send_date"),
            cancel.alias("cancel_date"),
            feed_time_to_utc("update_date", tz).alias("update_time"),
            cancel.isNotNull().alias("cancelled"),
            feed_decimal("coupon_waribiki").alias("coupon"),
        )
    )


def latest_details(order_feed: DataFrame) -> DataFrame:
    """Per shop order, the details of its latest landed row that has them."""
    return (
        order_feed.where(F.col("order_details").isNotNull())
        .groupBy("backend_id", "order_no")
        .agg(F.max_by("order_details", "fetched_at").alias("order_details"))
    )


def flatten_order_lines(order_feed: DataFrame, product: DataFrame, bindings: DataFrame | None = None) -> DataFrame:
    """One sale line per detail of each order's latest version, with its product.

    An order with any detail whose item has no product is rejected whole: all
    its lines carry ``rejected``. Columns: ``backend_id, order_no, pos,
    order_d_no, item_id, product_id, name, quantity, price_unit, cost,
    rejected``.
    """
    lines = latest_details(order_feed).select(
        "backend_id", "order_no", F.posexplode("order_details").alias("p", "d")
    ).withColumn("item_id", F.col("d.item_id"))
    prods = bound_products(product, bindings).select("backend_id", "item_id", "product_id")
    # One item sells far more than the rest: split its rows off to a broadcast join.
    resolved = skew_split_join(lines, prods, ["backend_id", "item_id"], "left",
                               key_source=order_feed.select("backend_id", F.explode("order_details.item_id").alias("item_id")))
    per_order = Window.partitionBy("backend_id", "order_no")
    return resolved.select(
        "backend_id", "order_no", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("d.order_d_no").alias("order_d_no"), "item_id", "product_id",
        F.col("d.item_name").alias("name"),
        feed_decimal("d.quantity").alias("quantity"), feed_decimal("d.teika").alias("price_unit"),
        feed_decimal("d.shire_price").alias("cost"),
        F.max(F.col("product_id").isNull()).over(per_order).alias("rejected"),
    )


def rejected_orders(lines: DataFrame, entity: str = "order", reason: str = "unknown_item") -> DataFrame:
    """Reject rows (one per order) for orders whose lines are rejected."""
    return lines.where(F.col("rejected")).select(
        "backend_id", F.lit(entity).alias("entity"), F.col("order_no").cast("string").alias("external_id"),
        F.lit(reason).alias("reason"),
    ).distinct()
