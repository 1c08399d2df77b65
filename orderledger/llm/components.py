"""Connected components of a graph given as links, by joins and grouped minima only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import share_code
from orderledger.sources.storage import materialize


def local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by one link from each node to the smallest node it is joined with there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        rows = [(x, root(x)) for x in parent]
        columns = [pa.array([r[i] for r in rows if r[0] != r[1]], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, names=["high", "low"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link to another.

    Every round points each node at the smallest node near it, first its larger
    neighbours, then its smaller ones, until every link leads to the smallest
    node of its component; the number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared folder. A node with very
    many links is no harder than others: minima are combined before the
    shuffle, and the joins can be split. Null ends and links of a node with
    itself are left out.
    """
    ends = share_code(links).select(F.col(a).cast("long").alias("high"), F.col(b).cast("long").alias("low"))
    edges = materialize(ends.where("high != low").mapInArrow(local_forests, "high long, low long").distinct(), "links")
    while True:
        # Done when every node points at one other only, and none at a node that points further.
        uses = edges.select("high", F.lit(1).alias("points"), F.lit(0).alias("held")).unionAll(edges.select("low", F.lit(0), F.lit(1)))
        if not uses.groupBy("high").agg(F.sum("points").alias("points"), F.max("held").alias("held")).where("points + held > 1 and points > 0").count():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        both = edges.unionAll(edges.select("low", "high"))
        nearest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        larger = both.where("low > high").join(nearest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        moved = larger.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(moved.unionAll(smallest).distinct(), "links")
