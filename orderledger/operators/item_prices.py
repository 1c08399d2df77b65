"""Prices of shop items over time, and the prices valid at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.functions.feedtime import SHOP_TZ, feed_time_to_utc
from orderledger.functions.money import feed_decimal
from orderledger.operators.skew import skew_split_join

ITEM = ["backend_id", "item_id"]


def item_price_history(item_feed: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Periods in which an item's prices stayed the same: ``valid_from`` included, ``valid_to`` excluded.

    A landed row counts from its update, else its registration; rows without
    a readable time or price are ignored. Of the rows for one moment the latest
    landed counts, so repeats and the order of landing change nothing.
    """
    rows = item_feed.select(
        *ITEM, F.coalesce(feed_time_to_utc("update_date", tz), feed_time_to_utc("regist_date", tz)).alias("valid_from"),
        F.struct("fetched_at", feed_decimal("teika").alias("list_price"), feed_decimal("shire_price").alias("cost")).alias("v"),
    ).where("valid_from IS NOT NULL AND v.list_price IS NOT NULL AND v.cost IS NOT NULL")
    versions = rows.groupBy(*ITEM, "valid_from").agg(F.max("v").alias("v")).select(*ITEM, "valid_from", "v.list_price", "v.cost")
    in_time = Window.partitionBy(*ITEM).orderBy("valid_from")
    before = F.lag(F.struct("list_price", "cost")).over(in_time)
    changes = versions.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.struct("list_price", "cost")))
    return changes.select(*ITEM, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "list_price", "cost")


def prices_at(rows: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """``rows`` with ``valid``, the period of their item (``backend_id, item_id``) that holds their time ``at``, or NULL.

    Periods are filed under each month they touch, so a row meets only the
    few periods of its own month, and an item with very many rows is spread
    over its months and, where that isn't enough, over several tasks.
    """
    last = rows.select(F.max(F.to_date(at))).scalar()
    first, stop = F.trunc("valid_from", "month"), F.trunc(F.coalesce(F.to_date("valid_to"), last), "month")
    by_month = history.where(first <= stop).select(
        *ITEM, F.struct("valid_from", "valid_to", "list_price", "cost").alias("p"),
        F.explode(F.sequence(first, stop, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    ).groupBy(*ITEM, "month").agg(F.collect_list("p").alias("periods"))
    found = skew_split_join(rows.withColumn("month", F.trunc(at, "month")), by_month, [*ITEM, "month"], "left")
    holds = F.filter("periods", lambda p: (p["valid_from"] <= F.col(at)) & (p["valid_to"].isNull() | (F.col(at) < p["valid_to"])))
    return found.withColumn("valid", F.get(holds, F.lit(0))).drop("month", "periods")
