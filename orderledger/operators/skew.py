"""Joins that stay balanced when some keys hold a large share of the rows.

Every imported order of a shop is booked to that shop's one customer, so a
join of invoices or deliveries with partners meets a key that may hold a
third of all rows; a sort-merge join would send all of them to one task.
``skew_split_join`` counts how many rows each key holds, cuts the rows of
heavy keys into pieces by a salt, repeats just those keys' dimension rows once
for each piece, and joins everything once on key and salt. A key is heavy if
it holds more than its part of the rows of an evenly filled task, so there are
never more heavy keys than a fixed multiple of the shuffle partitions, however
large the data is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_MIN_ROWS = 100_000
# Session setting that overrides HOT_MIN_ROWS, for clusters with other task sizes.
MIN_ROWS_SETTING = "orderledger.skew.minRows"
PIECES_PER_PARTITION = 16


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _pieces(df: DataFrame) -> int:
    return PIECES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def heavy_keys(df: DataFrame, key: str | list[str], min_rows: int | None = None) -> DataFrame:
    """Keys of ``df`` that hold at least ``min_rows`` rows and one piece of all rows, with ``_salts``, their pieces.

    All rows make ``PIECES_PER_PARTITION`` pieces for each shuffle partition;
    there are at most as many heavy keys as pieces. Keys with a NULL are left out.
    """
    if min_rows is None:
        min_rows = int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(HOT_MIN_ROWS)))
    keys, pieces = _keys(key), _pieces(df)
    counts = df.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_rows") * pieces / df.select(F.count(F.lit(1))).scalar()
    return counts.where((F.col("_rows") >= min_rows) & (share >= 1)).select(*keys, F.ceil(share).alias("_salts"))


def skew_split_join(large: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner",
                    key_source: DataFrame | None = None, min_rows: int | None = None) -> DataFrame:
    """``large.join(dim, key, how)`` with the rows of heavy keys spread over many tasks.

    ``how`` is ``inner`` or ``left``. ``key_source`` is a cheap DataFrame with
    the same key column whose key frequencies stand for those of ``large``
    (typically the base table's column), so the plan of ``large`` runs once;
    by default the keys of ``large`` itself are counted. Frequencies only
    decide how rows are spread, never which rows join.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    keys = _keys(key)
    heavy = F.broadcast(heavy_keys(large if key_source is None else key_source, keys, min_rows))
    # Rows with a NULL key match nothing, so any piece will do for them.
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    salts = F.when(no_key, F.lit(_pieces(large))).otherwise(F.coalesce("_salts", F.lit(1)))
    spread = large.join(heavy, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*large.columns), salts)).drop("_salts")
    repeated = dim.join(heavy, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_salts", F.lit(1)) - 1))).drop("_salts")
    return spread.join(repeated, [*keys, "_salt"], how).drop("_salt")
