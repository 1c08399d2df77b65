"""Near-duplicate vectors by random hyperplanes, and exact search by a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger.llm.components import connected_components
from orderledger.llm.texts import share_code
from orderledger.sources.storage import materialize

BLOCK = 2048
CELLS = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(whole), -1)


def table_plan(rows: int, threshold: float, missed: float = 0.003) -> tuple[int, int]:
    """Bits a table and number of tables, so that a pair at the threshold is missed with chance ``missed`` at most.

    Bits follow the logarithm of the number of rows, which keeps buckets of
    unlike vectors at about the same size whatever the input.
    """
    bits = max(8, ceil(log2(max(rows, 1) / 256)))
    return bits, ceil(log(missed) / log(1 - (1 - acos(threshold) / pi) ** bits))


def signatures(bits: int, tables: int):
    """A task function that adds to each vector its bucket in every table: the signs of its products with fixed random directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            buckets = np.zeros((len(vectors), tables), np.int64)
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                planes = np.random.default_rng(7).normal(size=(n, tables * bits))
                signs = (matrix(vectors.take(pa.array(own))) @ planes > 0).reshape(len(own), tables, bits)
                buckets[own] = signs @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "buckets"])

    return run


def compare_blocks(threshold: float):
    """A task function that links the vectors of one bucket, or of two blocks of a large one."""
    def run(rows: pa.Table) -> pa.Table:
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        block, table, first, second = rows["block"].to_numpy(), rows["t"][0].as_py(), rows["i"][0].as_py(), rows["j"][0].as_py()
        unit, buckets = matrix(rows["vector"]), matrix(rows["buckets"], np.int64)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.sqrt((unit**2).sum(1, keepdims=True))
        a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
        if first != second:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        # A pair that several tables bring together counts in the first of them only.
        earliest = np.ones(len(a), bool)
        for t in range(table):
            earliest &= buckets[a, t] != buckets[b, t]
        a, b = a[earliest], b[earliest]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        low = ids.copy()
        while len(a):
            least = np.minimum(low[a], low[b])
            new = low.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            if (new == low).all():
                break
            low = new
        found = links > 0
        return pa.table({"rep": ids[found], "links": links[found].astype(np.int64), "low": low[found]})

    return run


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of ``threshold`` or more.

    Returns each row's key, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable) and ``kept`` (whether the row
    is that one). Candidates share a bucket in one of several tables of
    hyperplane signs; each is checked by its exact cosine, so no link is wrong,
    and one at the threshold is missed with a chance of 0.3 % at most. Equal vectors are
    compared once and count as often as they occur. Large buckets are compared
    in blocks. Rows without a label, and null, zero or non-finite vectors, link
    with nothing; vectors of different lengths never link.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    good = usable(value) & F.exists(value, lambda x: x != 0) & F.col(f"`{label}`").isNotNull()
    rows = share_code(df).select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"), F.when(good, value).alias("vector"))
    same = ["label", "vector"]
    reps = materialize(rows.where("vector is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")
    bits, tables = table_plan(reps.count(), threshold)
    signed = reps.select("rep", "copies", "label", "vector").mapInArrow(
        signatures(bits, tables), reps.select("rep", "copies", "label", "vector").withColumn("buckets", F.array(F.lit(0).cast("long"))).schema)
    signed = materialize(signed, "signatures")
    place = ["label", "n", "t", "bucket"]
    spread = signed.withColumn("n", F.size("vector")).select("*", F.posexplode("buckets").alias("t", "bucket"))
    large = spread.groupBy(*place).agg(F.count("*").alias("size")).where(F.col("size") > BLOCK).select(*place, F.ceil(F.col("size") / BLOCK).alias("blocks"))
    split = spread.join(large, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    pairs = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = materialize(pairs.groupBy(*place, "i", "j").applyInArrow(compare_blocks(threshold), "rep long, links long, low long"), "found")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found, "rep", "low").withColumnRenamed("id", "rep")
    known = reps.join(links, "rep", "left").join(components, "rep", "left")
    component = F.coalesce("component", "rep", "id")
    return rows.join(known, same, "left").select(
        F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def best_in_block(k: int, low: int, width: float):
    """A task function for the ``k`` best candidates of one block for each query of one block.

    The scan reads only each component's cell, which bounds every score from
    above. Exact vectors are then read in the order of that bound, until no
    bound left reaches the k-th exact score.
    """
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(candidates) and len(queries):
            ids, exact = candidates["id"].to_numpy(), matrix(candidates["vector"], np.int64)
            asked, points = queries["id"].to_numpy(), matrix(queries["vector"], np.int64)
            cells = np.minimum((exact - low) // width, CELLS - 1).astype(np.uint8)
            middle = (low + (cells + 0.5) * width).astype(np.float64)
            bounds = points @ middle.T + np.abs(points).sum(1, keepdims=True) * (width / 2 + 1e-6)
            for query, point, bound in zip(asked, points, bounds, strict=True):
                bound[ids == query] = -np.inf
                order = np.argsort(-bound)
                order = order[: np.isfinite(bound).sum()]
                scores = np.zeros(0, np.int64)
                while len(scores) < len(order):
                    if len(scores) >= k and bound[order[len(scores)]] < np.partition(scores, -k)[-k]:
                        break
                    scores = np.concatenate([scores, exact[order[len(scores) : len(scores) + 64]] @ point])
                read = ids[order[: len(scores)]]
                out += [(query, read[x], scores[x]) for x in np.lexsort((read, -scores))[:k]]
        columns = np.array(out, np.int64).reshape(-1, 3)
        return pa.table({name: columns[:, i] for i, name in enumerate(("query_id", "vec_id", "score"))})

    return run


def search_top_k(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256, block: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row, exactly.

    Components are turned into ``floor(scale * x)``, scores are integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller key, and a query with fewer than ``k`` others gets them all.
    Null vectors and those with null or non-finite components take no part, and
    only vectors of equal length meet. Candidates and queries are dealt into blocks of bounded size; every block
    of queries meets every block of candidates in a task of its own.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    ints = F.transform(value, lambda x: F.floor(x * scale).cast("long"))
    rows = materialize(share_code(df).where(usable(value)).select(
        F.col(f"`{key}`").alias("id"), ints.alias("vector"), F.size(value).alias("n"), is_query.alias("asks")), "vectors")
    size, asking, low, high = rows.agg(
        F.count("*"), F.count_if("asks"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    parts, groups = ceil(max(size, 1) / block), ceil(max(asking, 1) / 1024)

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = rows.withColumn("part", own(parts)).withColumn("asked", every(groups)).groupBy("n", "part", "asked")
    queries = rows.where("asks").withColumn("asked", own(groups)).withColumn("part", every(parts)).groupBy("n", "part", "asked")
    width = max(1.0, ((high or 0) - (low or 0) + 1) / CELLS)
    best = candidates.cogroup(queries).applyInArrow(best_in_block(k, low or 0, width), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
