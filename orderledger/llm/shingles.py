"""Near-duplicate texts: an exact Jaccard join on word shingles by a token-group matrix.

A text is the set of its distinct five-word shingles, held as 64-bit hashes.
Hash order is the same random order for all texts. Two sets that are alike
enough must share several of their first shingles in that order, so only these
are compared at first, and texts that share too few with all others drop out.

The rest are put into groups of similar texts, by comparing each with a few that
are typical of those around it. The matrix holds which shingles occur in which
group. How many of a text's first shingles a group holds bounds how many any
member can share, so a text is compared with the members of those groups only
whose bound reaches what the threshold asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.llm.components import connected_components
from orderledger.llm.hashing import mix, powers, shingle_sets
from orderledger.llm.texts import chunks, map_texts, share_code
from orderledger.sources.storage import materialize

MOST_COMMON = 100_000
SIMILAR = 50  # the least similarity, in percent, with a typical text that puts a text into its group
FEW = 50
BLOCK, ASKING = 512, 4096
SET_BASE = np.uint64(0xD6E8FEB86659FD93)


def whole(n: Column, percent: int) -> Column:
    """The least shared shingles that a set of ``n`` needs with any set it is linked to."""
    return F.ceil(n * percent / 100)


def spare(n: Column) -> Column:
    """How many more of the first shingles are compared than one link needs; two linked sets share about as many."""
    return F.floor(n / 20) + 1


def least_shared(n: Column) -> Column:
    """How many of its first shingles a set of ``n`` shares at least with any set it is linked to."""
    return F.greatest(F.lit(1), F.floor(n / 20))


def prefix_sizes(n: np.ndarray, percent: int) -> np.ndarray:
    return n + n * -percent // 100 + n // 20 + 1


def set_hashes(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One hash for each set of sorted hashes; 0 for an empty set."""
    sizes = np.diff(edges)
    place = np.arange(len(hashes)) - np.repeat(edges[:-1], sizes)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(SET_BASE, int(sizes.max(initial=0)))[place], dtype=np.uint64, out=sums[1:])
    return np.where(sizes > 0, mix(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def summaries(texts: list[str | None]) -> list[np.ndarray]:
    hashes, edges = shingle_sets(texts)
    return [np.diff(edges), set_hashes(hashes, edges)]


def first_shingles(percent: int):
    """A task function that gives the first shingles of each text, and of equal sets in a batch only those of one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, seen = batch.column(0).to_pylist(), np.zeros(0, np.int64)
            for begin, end in chunks(texts):
                hashes, edges = shingle_sets(texts[begin:end])
                n, sets = np.diff(edges), set_hashes(hashes, edges)
                fresh = np.zeros(len(n), bool)
                fresh[np.unique(sets, return_index=True)[1]] = True
                fresh &= ~np.isin(sets, seen)
                seen = np.concatenate([seen, sets[fresh]])
                most = np.where(fresh, prefix_sizes(n, percent), 0)
                kept = np.arange(len(hashes)) - np.repeat(edges[:-1], n) < np.repeat(most, n)
                owner = np.repeat(np.arange(len(n)), n)[kept]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), pa.array(sets[owner])], names=["shingle", "set"])

    return run


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and set, those whose shingle is in two or more different sets."""
    rest, given = np.zeros((2, 0), np.int64), False  # the last row so far, and whether it was given out
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], 1)
        rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)]] if rows.shape[1] else rows
        same = rows[0, 1:] == rows[0, :-1]
        found = np.r_[False, same] | np.r_[same, False]
        last = bool(found[-1:].any()) or (given and rows.shape[1] == 1)
        if given:
            found[:1] = False
        rest, given = rows[:, -1:], last
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in rows], names=["shingle", "set"])


def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in more than a few of a batch's sets, with their number."""
    for batch in batches:
        shingles, counts = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(0)]), return_counts=True)
        many = counts >= 8
        yield pa.RecordBatch.from_arrays([pa.array(shingles[many]), pa.array(counts[many])], names=["shingle", "n"])


def rarest_shingles(percent: int, common: np.ndarray):
    """A task function that gives the first shingles of each set, the ``common`` ones (sorted by hash, with their rank) last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for packed in batch.column("hashes"):
                hashes = np.frombuffer(packed.as_buffer(), np.int64)
                at = np.minimum(np.searchsorted(common[0], hashes), max(0, common.shape[1] - 1))
                rank = np.where(common[0][at] == hashes, common[1][at], 0) if common.shape[1] else np.zeros(len(hashes), np.int64)
                chosen.append(hashes[np.lexsort((hashes, rank))[: prefix_sizes(len(hashes), percent)]])
            owners = np.repeat(batch.column("id").to_numpy(), [len(x) for x in chosen])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen)), pa.array(owners)], names=["shingle", "set"])

    return run


def alike(percent: int):
    """A task function that keeps the pairs of similar sets, and tells which of them are linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, linked = [], []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                union = len(np.unique(np.concatenate([x, y])))
                shared = len(x) + len(y) - union
                linked.append(100 * shared >= percent * union)
                similar.append(linked[-1] or 100 * shared >= SIMILAR * union)
            columns = [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "linked"]).filter(pa.array(similar, pa.bool_()))

    return run


def meet(percent: int):
    """A task function that looks for a link from each asking set to each other component in a block of sets."""
    def run(asking: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(asking) and len(held):
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in held["hashes"]]
            sizes, hashes, members, components = np.array([len(x) for x in sets]), np.concatenate(sets), held["id"].to_numpy(), held["component"].to_numpy()
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
            for key, component, packed in zip(asking["id"].to_pylist(), asking["component"].to_pylist(), asking["hashes"], strict=True):
                own = np.frombuffer(packed.as_buffer(), np.int64)
                begin, end = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                at = np.arange((end - begin).sum()) + np.repeat(end - np.cumsum(end - begin), end - begin)
                shared = np.bincount(owner[at], minlength=len(sets))
                linked = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (components != component))
                found += [(key, int(members[linked[i]])) for i in np.unique(components[linked], return_index=True)[1]]
        return pa.table({name: pa.array([x[i] for x in found], pa.int64()) for i, name in enumerate("ab")})

    return run


def join_similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns each row's key, ``n_shingles`` and ``component_id``, the smallest
    key reachable by links. Words are runs of non-whitespace bytes with A-Z in
    lower case; a text with fewer than five is one shingle. Null texts and
    those without words have no shingles and link with nothing. Texts with
    equal sets are compared as one, however many there are.
    """
    share_code(df)
    size = materialize(map_texts(df, [key], text, "n bigint, set bigint", lambda: summaries).withColumnRenamed(key, "id"), "sizes")
    sets = materialize(size.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n")), "sets")
    tokens = df.select(F.col(f"`{text}`").alias("body")).where("body is not null").mapInArrow(first_shingles(percent), "shingle long, set long")
    shared = materialize(tokens.repartition("shingle").sortWithinPartitions("shingle", "set").mapInArrow(repeated, "shingle long, set long"), "shingles")

    # A text that has fewer repeated shingles than a link needs has no link.
    ids = shared.groupBy("set").agg(F.count("*").alias("found")).join(sets, "set").where(F.col("found") >= least_shared(F.col("n"))).select("id")
    bodies = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("body")).join(ids, "id", "left_semi")

    def packed(texts: list[str | None]) -> list[list[bytes]]:
        hashes, edges = shingle_sets(texts)
        return [[hashes[i:j].tobytes() for i, j in zip(edges, edges[1:], strict=False)]]

    whole_sets = materialize(map_texts(bodies, ["id"], "body", "hashes binary", lambda: packed), "sets")

    # Of the texts left, compare the rarest shingles: passages that many texts quote then say little.
    counts = whole_sets.select("hashes").mapInArrow(frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas()
    common = often.assign(rank=range(len(often), 0, -1)).sort_values("shingle")[["shingle", "rank"]].to_numpy(np.int64).T
    rare = whole_sets.mapInArrow(rarest_shingles(percent, common), "shingle long, set long").repartition("shingle").sortWithinPartitions("shingle", "set")
    again = materialize(rare.mapInArrow(repeated, "shingle long, set long").withColumnRenamed("set", "id"), "shingles")
    able = again.groupBy("id").agg(F.count("*").alias("found")).join(sets, "id").where(F.col("found") >= least_shared(F.col("n")))
    compared = F.col("n") - whole(F.col("n"), percent) + spare(F.col("n"))
    rows = materialize(again.join(able.select("id", "n", (F.col("found") / compared).alias("typical")), "id"), "shingles")

    def compare(pairs: DataFrame) -> DataFrame:
        x, y = (whole_sets.select(F.col("id").alias(i), F.col("hashes").alias(h)) for i, h in (("a", "x"), ("b", "y")))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(alike(percent), "a long, b long, linked boolean")

    # Each text is tried with the one that most often leads the texts with the same shingle: the one that shares most of
    # its shingles with others, with ties in a new order each time, until this links few more.
    first, similar, placed, total, tries = None, None, rows.withColumn("component", F.col("id")), 0, 0
    while True:
        leader = F.max_by(F.struct("id", "component"), F.struct("typical" if tries % 2 == 0 else F.lit(0.0), F.xxhash64("id", F.lit(tries)))).alias("leader")
        near = placed.join(placed.groupBy("shingle").agg(leader), "shingle").where(F.col("component") != F.col("leader.component"))
        counts = near.groupBy("id", "n", F.col("leader.id").alias("b")).agg(F.count("*").alias("times"))
        tried = counts.where(F.col("times") >= least_shared(F.col("n"))).groupBy("id").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
        new = materialize(compare(tried.withColumnRenamed("id", "a")), "links")
        similar = new.select("a", "b") if similar is None else similar.unionAll(new.select("a", "b"))
        links = new.where("linked").select("a", "b")
        joined, tries = links.count(), tries + 1
        total += joined
        if joined or first is None:
            components = connected_components(links if first is None else first.unionAll(links))
            first = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            placed = materialize(rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")), "components")
        if joined * FEW <= total:
            break

    # Groups hold whole components, and texts that are similar but not linked.
    groups = connected_components(first.unionAll(similar)).withColumnRenamed("component", "group")
    grouped = materialize(placed.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "groups")

    # The matrix, and the bound of each text with each other group that shares a shingle.
    matrix = grouped.groupBy("shingle", "group").agg(F.lit(1).alias("one")).select("shingle", F.col("group").alias("other"))
    members = materialize(grouped.select("group", "id", "n", "component").distinct(), "members")
    sizes = members.groupBy(F.col("group").alias("other")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    several = matrix.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
    bounds = (grouped.join(several, "shingle").join(matrix, "shingle").where(F.col("group") != F.col("other"))
              .groupBy("id", "n", "component", "other").agg(F.count("*").alias("bound")).join(sizes, "other"))
    n, low, high = F.col("n"), F.greatest("low", whole(F.col("n"), percent)), F.least("high", F.floor(F.col("n") * 100 / percent))

    def needed(other: Column) -> Column:
        union = F.ceil((n + other) * percent / (100 + percent))
        return union - F.greatest(whole(n, percent) - spare(n), whole(other, percent) - spare(other)) - 1

    open_groups = bounds.where((low <= high) & (F.col("bound") >= F.least(needed(low), needed(high)))).select("id", "component", "other")
    # In its own group a text need not ask if it is in the largest component: the other end of such a link asks.
    parts = members.groupBy("group", "component").agg(F.count("*").alias("texts"))
    largest = parts.groupBy("group").agg(F.max_by("component", F.struct("texts", "component")).alias("largest"), F.sum("texts").alias("texts"))
    inside = members.join(largest, "group").where("component != largest").select("id", "component", F.col("group").alias("other"))
    opened = materialize(open_groups.unionAll(inside), "open")
    # Texts meet the members block by block, in parts of bounded size on both sides.
    tables = opened.groupBy("other").agg(F.ceil(F.count("*") / ASKING).alias("parts")).join(
        largest.select(F.col("group").alias("other"), F.ceil(F.col("texts") / BLOCK).alias("blocks")), "other")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    meeting = ["other", "block", "part"]
    asking = opened.join(tables, "other").select("other", "id", "component", F.pmod(F.xxhash64("id"), "parts").alias("part"), every("blocks").alias("block"))
    held = members.withColumnRenamed("group", "other").join(tables, "other").select(
        "other", "id", "component", F.pmod(F.xxhash64("id"), "blocks").alias("block"), every("parts").alias("part"))
    asking, held = (x.join(whole_sets, "id").select(*meeting, "id", "component", "hashes").toDF(*meeting, "id", "component", "hashes") for x in (asking, held))
    met = asking.groupBy(*meeting).cogroup(held.groupBy(*meeting)).applyInArrow(meet(percent), "a long, b long")
    links = first.unionAll(met)
    found = connected_components(links).select("id", "component")
    of_set = sets.join(found, "id", "left").select("set", F.coalesce("component", "id").alias("component_id"))
    return size.join(of_set, "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
