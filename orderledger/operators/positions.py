"""Dense positions in a global order, and run numbering that crosses groups.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by Spark, each partition
counts its rows, and the running total of those counts (one row per
partition, so its size is bounded by the partition count, not the data) gives
each partition its offset. The positioned rows are written to the shared
folder so that a lost executor never recomputes a different order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger.sources.storage import materialize

_LOW_BITS = (1 << 33) - 1


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "pos", store: bool = True, base: str | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must end with a unique tie-breaker so that the position is
    deterministic. With ``store`` the result is written once to the shared
    folder and read back. With ``keep_partition`` the sorted partition
    (``_part``) and the row's index in it (``_idx``) are kept, for
    operators that scan the global order partition by partition.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).drop("_mid")
    if store:
        sorted_rows = materialize(sorted_rows, "positions", base)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("long"))
        .drop("_off")
    )
    return out if keep_partition else out.drop("_part", "_idx")


def run_numbers(df: DataFrame, key: str, pos: str = "pos", name: str = "line_no") -> DataFrame:
    """Number consecutive rows (by ``pos``) that share a non-empty ``key``.

    A row counts 1 plus the rows immediately before it, without a break, that
    carry the same ``key``; the count restarts at any change and is 1 when the
    key is ``''`` or NULL. ``df`` comes from ``with_global_position(...,
    keep_partition=True)``: every window below is partitioned by the sorted
    partition, whose size the range sort bounds, so no key, however common,
    gathers in one task. Runs that cross a partition boundary are carried by
    a table with one row per partition.
    """
    k = F.coalesce(F.col(key), F.lit(""))
    in_part = Window.partitionBy("_part").orderBy("_idx")
    rows = df.withColumn("_k", k).withColumn("_prev", F.lag("_k").over(in_part))
    # One row per sorted partition: its last key, seen by the next partition's first row.
    per_part = rows.groupBy("_part").agg(F.max_by("_k", "_idx").alias("_last_k"))
    across = Window.orderBy("_part")
    carry = per_part.select(
        "_part",
        F.lag("_last_k").over(across).alias("_prev_part_k"),
    )
    rows = rows.join(F.broadcast(carry), "_part")
    # The first row of a partition continues the previous partition's last key.
    prev_full = F.coalesce(F.col("_prev"), F.col("_prev_part_k"))
    is_start = (F.col("_k") == "") | prev_full.isNull() | (prev_full != F.col("_k"))
    rows = rows.withColumn("_start", F.when(is_start, F.col(pos)))
    starts = rows.groupBy("_part").agg(F.max("_start").alias("_part_start"))
    carried = starts.select(
        "_part",
        F.max("_part_start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried_start"),
    )
    local = F.max("_start").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.join(F.broadcast(carried), "_part")
        .withColumn(name, (F.col(pos) - F.coalesce(local, F.col("_carried_start")) + 1).cast("long"))
        .drop("_k", "_prev", "_prev_part_k", "_start", "_carried_start", "_part", "_idx")
    )


def segmented_running_sums(
    df: DataFrame, segment: str, order: list[Column], values: dict[str, Column], sum_type: str,
    base: str | None = None,
) -> DataFrame:
    """Add running sums of ``values`` within each ``segment``, in ``order``.

    ``order`` must begin with ``segment`` (so each segment is contiguous) and
    end with a unique tie-breaker. Rows are placed in the global order by a
    range sort; sums run inside each sorted partition, and a segment that
    continues from earlier partitions adds what those partitions held of it.
    The carry table has one row per partition, so a segment holding most of
    the rows is still summed by many tasks. Sums are cast to ``sum_type``.
    """
    names = list(values)
    positioned = with_global_position(
        df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()]), order, "_gpos",
        base=base, keep_partition=True,
    )
    ends = positioned.groupBy("_part").agg(
        F.min_by(segment, "_idx").alias("_first_seg"), F.max_by(segment, "_idx").alias("_last_seg"),
    )
    tails = positioned.join(F.broadcast(ends), "_part").where(F.col(segment) == F.col("_last_seg")).groupBy(
        "_part", "_last_seg"
    ).agg(*[F.sum(f"_v_{n}").cast(sum_type).alias(f"_t_{n}") for n in names])
    # For each partition, the rows of its first segment held by earlier partitions.
    earlier = tails.select(F.col("_part").alias("_q"), F.col("_last_seg").alias("_first_seg"),
                           *[f"_t_{n}" for n in names])
    carry = ends.join(earlier, "_first_seg").where(F.col("_q") < F.col("_part")).groupBy("_part", "_first_seg").agg(
        *[F.sum(f"_t_{n}").cast(sum_type).alias(f"_c_{n}") for n in names]
    )
    in_seg = Window.partitionBy("_part", segment).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = positioned.join(F.broadcast(carry), "_part", "left")
    for n in names:
        local = F.sum(f"_v_{n}").over(in_seg).cast(sum_type)
        carried = F.when(F.col(segment) == F.col("_first_seg"), F.col(f"_c_{n}"))
        out = out.withColumn(n, (local + F.coalesce(carried, F.lit(0).cast(sum_type))).cast(sum_type))
    return out.drop("_part", "_idx", "_gpos", "_first_seg", *[f"_v_{n}" for n in names],
                    *[f"_c_{n}" for n in names])
