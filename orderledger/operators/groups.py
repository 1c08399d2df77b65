"""Groups of rows that hang together over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.sources.storage import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the lowest id within reach, of every id that is linked to a lower one.

    ``links`` has two columns of ids, in any order and with repeats. Each round
    hangs every id's higher neighbours, then its lower ones, on the lowest id
    beside it, until each id has one link, to the lowest of its group. Long
    chains halve from round to round, and the lowest neighbour is found by a
    minimum that Spark combines before it shuffles, so ids with very many links
    cost no more than others. Each round is stored in the shared folder.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("low")).distinct(), "links")
    while not settled(edges):
        beside = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        nearest = beside.groupBy("id").agg(F.min("low").alias("low")).select("id", F.least("id", "low").alias("group_id"))
        # An id's higher neighbours move from it to the lowest id that it knows.
        raised = edges.select("id", F.col("low").alias("via")).join(
            nearest.withColumnRenamed("id", "via"), "via").select("id", F.col("group_id").alias("low")).distinct()
        lowest = raised.groupBy("id").agg(F.min("low").alias("group_id"))
        others = raised.join(lowest, "id").where("low > group_id").select(F.col("low").alias("id"), F.col("group_id").alias("low"))
        edges = materialize(others.unionByName(lowest.withColumnRenamed("group_id", "low")).distinct(), "links")
    return edges.withColumnRenamed("low", "group_id")


def settled(edges: DataFrame) -> bool:
    """Whether every id has one link, and none leads to an id that is linked further down."""
    ends = edges.select("id", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("low").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 0 AND down + up > 1").isEmpty()
