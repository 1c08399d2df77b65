"""Landed shop-feed rows: eligibility, change windows, versions and quarantine.

Each poll lands one row per record, and consecutive daily polls overlap by a
day, so the same record version usually lands twice and some rows land late.
The operators here are written so that repeated or late rows change nothing:
they take minima, maxima or distinct sets per record key, which do not
depend on how the rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.feedtime import (
    SHOP_TZ, feed_time_to_utc, instant_to_ntz, is_absent, is_bad_time,
)
from orderledger.operators.skew import skew_split_join

ORDER_DATES = ("regist_date", "update_date", "send_date", "cancel_date")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def is_eligible_order() -> Column:
    """Display number, send date and free item present; not a subscription header.

    The free item counts as present for any non-empty text, ``'0'`` included.
    The subscription flag must be NULL, blank, or text whose integer value is 0.
    """
    flag = F.trim(F.col("is_teiki_header_flg"))
    not_header = flag.isNull() | (flag == "") | (flag.try_cast("int") == 0)
    return (
        ~_blank(F.col("order_disp_no"))
        & ~is_absent("send_date")
        & ~_blank(F.col("free_item1"))
        & F.coalesce(not_header, F.lit(False))
    )


def eligible_orders(order_feed: DataFrame) -> DataFrame:
    """Every landed order row the import may take, repeats included."""
    return order_feed.where(is_eligible_order())


def cursor_cutoffs(backend: DataFrame, cursor_col: str, overlap_days: int = 1) -> DataFrame:
    """Per backend, the stored cursor minus the poll overlap (``cutoff``; NULL = take all)."""
    return backend.select(
        F.col("id").alias("backend_id"),
        (F.col(cursor_col) - F.make_dt_interval(days=F.lit(overlap_days))).alias("cutoff"),
    )


def changed_since(item_feed: DataFrame, backend: DataFrame, tz: str = SHOP_TZ,
                  cursor_col: str = "products_fetched_at") -> DataFrame:
    """Item rows registered or updated, to the second, at or after their shop's cutoff.

    A shop with no stored cursor passes every row. Only rows are filtered; the
    output keeps every passing landed row with its original texts.
    """
    reg = F.date_trunc("second", feed_time_to_utc("regist_date", tz))
    upd = F.date_trunc("second", feed_time_to_utc("update_date", tz))
    latest = F.greatest(reg, upd)
    rows = item_feed.join(cursor_cutoffs(backend, cursor_col), "backend_id", "left")
    return rows.where(F.col("cutoff").isNull() | (latest >= F.col("cutoff"))).drop("cutoff")


def bound_products(product: DataFrame, bindings: DataFrame | None = None) -> DataFrame:
    """Products bound to shop items: lowest product id per ``(backend_id, item_id)``, and when it was synced.

    A product names one item itself; ``bindings`` adds items that share a product.
    """
    rows = product.select("backend_id", F.col("feed_item_id").alias("item_id"), F.col("id").alias("product_id"), "synced_at")
    if bindings is not None:
        rows = rows.unionByName(bindings)
    return (
        rows.where(F.col("item_id").isNotNull() & F.col("backend_id").isNotNull())
        .groupBy("backend_id", "item_id")
        .agg(F.min("product_id").alias("product_id"), F.min_by("synced_at", F.struct("product_id", -F.unix_micros(F.col("synced_at").cast("timestamp")))).alias("synced_at"))
    )


def is_up_to_date(tz: str = SHOP_TZ) -> Column:
    """Bound, both dates present, and updated strictly before the last sync.

    Needs ``synced_at`` (NULL when unbound, which never skips).
    """
    reg = feed_time_to_utc("regist_date", tz)
    upd = feed_time_to_utc("update_date", tz)
    return F.coalesce(reg.isNotNull() & (upd < F.col("synced_at")), F.lit(False))


def drop_up_to_date(item_feed: DataFrame, product: DataFrame, force: bool = False, tz: str = SHOP_TZ) -> DataFrame:
    """Item rows that still need importing; ``force`` keeps every row."""
    if force:
        return item_feed
    rows = item_feed.join(bound_products(product).drop("product_id"), ["backend_id", "item_id"], "left")
    return rows.where(~is_up_to_date(tz)).drop("synced_at")


def feed_times_to_utc(order_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """The four order dates of every landed row as UTC, with a flag for unreadable text."""
    bad = F.lit(False)
    for c in ORDER_DATES:
        bad = bad | is_bad_time(c)
    return order_feed.select(
        "backend_id", "order_no", "fetched_at",
        *[feed_time_to_utc(c, tz).alias(f"{c.split('_')[0]}_utc") for c in ORDER_DATES],
        bad.alias("bad"),
    )


def content_key(df: DataFrame, exclude: tuple[str, ...] = ("fetched_at",)) -> Column:
    """Exact text of a landed row's content, landing time excluded."""
    return F.to_json(F.struct(*[c for c in df.columns if c not in exclude]))


def latest_feed_versions(order_feed: DataFrame) -> DataFrame:
    """Per shop order: first and last landing, distinct versions, first cancellation."""
    return order_feed.groupBy("backend_id", "order_no").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct(content_key(order_feed)).alias("versions"),
        F.min(F.when(~is_absent("cancel_date"), F.col("fetched_at"))).alias("first_cancel_fetched_at"),
    )


def known_items(item_feed: DataFrame, product: DataFrame) -> DataFrame:
    """``(backend_id, item_id)`` known from the item feed or bound to a product."""
    return item_feed.select("backend_id", "item_id").unionByName(
        product.where(F.col("feed_item_id").isNotNull()).select(
            "backend_id", F.col("feed_item_id").alias("item_id")
        )
    ).distinct()


def quarantine_feed_records(supplier_feed: DataFrame, order_feed: DataFrame, item_feed: DataFrame,
                            product: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Landed records the sync cannot use, with the first reason that applies.

    Suppliers without a code are ``no_code``. Orders without details are
    ``no_detail``; else ``unknown_item`` when a detail's item is neither in the
    item feed nor bound to a product of that shop; else ``bad_time`` when a
    date is present but unreadable.
    """
    return supplier_quarantine(supplier_feed).unionByName(
        order_quarantine(order_feed, known_items(item_feed, product), tz)
    ).distinct()


def supplier_quarantine(supplier_feed: DataFrame) -> DataFrame:
    """Quarantine rows for landed suppliers without a code."""
    return supplier_feed.where(F.col("torihikisaki_cd").isNull()).select(
        F.lit("supplier").alias("entity"), "backend_id",
        F.col("torihikisaki_id").cast("string").alias("external_id"), "fetched_at",
        F.lit("no_code").alias("reason"),
    )


def order_quarantine(order_feed: DataFrame, known: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Quarantine rows for landed orders, given the known ``(backend_id, item_id)`` set."""
    details = order_feed.where(F.col("order_details").isNotNull()).select(
        "backend_id", "order_no", "fetched_at", F.explode("order_details.item_id").alias("item_id")
    )
    unknown = (
        skew_split_join(details, known.withColumn("_known", F.lit(True)), ["backend_id", "item_id"], "left")
        .where(F.col("_known").isNull())
        .select("backend_id", "order_no", "fetched_at")
        .distinct()
        .withColumn("_unknown", F.lit(True))
    )
    bad = F.lit(False)
    for c in ORDER_DATES:
        bad = bad | is_bad_time(c)
    rows = order_feed.join(unknown, ["backend_id", "order_no", "fetched_at"], "left")
    reason = (
        F.when(F.col("order_details").isNull(), F.lit("no_detail"))
        .when(F.col("_unknown"), F.lit("unknown_item"))
        .when(bad, F.lit("bad_time"))
    )
    return rows.select(
        F.lit("order").alias("entity"), "backend_id", F.col("order_no").cast("string").alias("external_id"),
        "fetched_at", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def advance_cursor(backend: DataFrame, item_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """New cursor per shop and entity: the latest poll time seen, never moving back.

    Columns: ``backend_id, entity, last_fetch`` (UTC ``TIMESTAMP_NTZ``).
    """
    polls = item_feed.select("backend_id", F.lit("products").alias("entity"), "fetched_at").unionByName(
        order_feed.select("backend_id", F.lit("orders").alias("entity"), "fetched_at")
    ).groupBy("backend_id", "entity").agg(F.max("fetched_at").alias("polled"))
    stored = backend.select(
        F.col("id").alias("backend_id"),
        F.explode(F.array(
            F.struct(F.lit("products").alias("entity"), F.col("products_fetched_at").alias("stored")),
            F.struct(F.lit("orders").alias("entity"), F.col("orders_fetched_at").alias("stored")),
        )).alias("c"),
    ).select("backend_id", "c.entity", "c.stored")
    return stored.join(polls, ["backend_id", "entity"], "left").select(
        "backend_id", "entity", F.greatest("stored", instant_to_ntz("polled")).alias("last_fetch")
    )


def feed_details(listed: DataFrame, details: DataFrame, key: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """Detail records of the listed ids, and rejects for listed ids that have none.

    ``listed`` and ``details`` carry ``backend_id``, ``key`` and ``fetched_at``.
    A detail fetch that failed (a listed id without its detail) never deletes
    anything; the id goes to the rejects with reason ``no_detail``.
    """
    ids = listed.select("backend_id", key).distinct()
    found = details.join(ids, ["backend_id", key], "left_semi")
    missing = listed.join(details.select("backend_id", key).distinct(), ["backend_id", key], "left_anti").select(
        "backend_id", F.lit(entity).alias("entity"), F.col(key).cast("string").alias("external_id"),
        F.lit("no_detail").alias("reason"), "fetched_at",
    )
    return found, missing
