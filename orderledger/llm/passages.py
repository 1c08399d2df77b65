"""Removal of passages that repeat across texts, after prefix-free parsing.

A rolling hash of short byte strings picks triggers: in every window of the
match length the string with the smallest hash is one, so two texts that share
a window share a trigger in it. Triggers cut the corpus into phrases, and each
distinct phrase, with the bytes around its trigger, is one dictionary entry
however often it occurs; the parse is the list of entries by text.

Repeats of whole entries follow from the dictionary alone. Only where entries
with the same trigger differ, at the ends of a repeated passage, are suffixes
of the dictionary put into order by their first bytes to find which of them an
earlier text has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.llm.hashing import RangeHashes, joined, mix
from orderledger.llm.texts import share_code, text_slices
from orderledger.sources.storage import materialize

TRIGGER = 10
PART_BYTES = 8 << 20
POSITION = (1 << 32) - 1


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def triggers(hashes: np.ndarray, match: int) -> np.ndarray:
    """Positions of one text's triggers, by the hashes of its short strings; every ``match`` bytes hold one whole."""
    span = match - TRIGGER + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least = smallest(hashes, span)
    # A position is a trigger if it holds the smallest hash of a window around it.
    edge = np.zeros(span - 1, np.uint64)
    highest = ~smallest(~np.concatenate([edge, least, edge]), span)
    return np.flatnonzero(hashes == highest)


def entries(texts: list[str | None], match: int) -> np.ndarray:
    """One column for each trigger: its text's index, its position, its hash and that of all windows around it.

    Above the position's 32 bits stand short hashes of the bytes just before
    and just after the trigger, half a window's reach each. Two entries share
    no window unless one of these is equal.
    """
    reach = match - TRIGGER
    half = reach // 2
    data, starts = joined(texts)
    padded = RangeHashes(np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(reach, np.uint8)]))
    hashes = padded.every(TRIGGER)[reach:]
    found = [triggers(hashes[a : max(a, b - TRIGGER + 1)], match) for a, b in zip(starts, starts[1:], strict=False)]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in found])
    if not len(owner):
        return np.zeros((4, 0), np.int64)
    position = np.concatenate(found)
    at = position + starts[owner]
    around = padded.at(at, 2 * match - TRIGGER)
    # Near an end of the text fewer windows hold the trigger; the entry says how many.
    left = np.minimum(position, reach)
    right = np.minimum(np.diff(starts)[owner] - position - TRIGGER, reach)
    for i in np.flatnonzero((left < reach) | (right < reach)):
        piece = data[at[i] - left[i] : at[i] + TRIGGER + right[i]].tobytes()
        around[i] = int.from_bytes(hashlib.blake2b(piece + bytes([left[i]]), digest_size=8).digest(), "little")
    before, after = (padded.at(x, half) >> np.uint64(49) for x in (at + reach - half, at + reach + TRIGGER))
    place = position | (before << np.uint64(47)).astype(np.int64) | (after << np.uint64(32)).astype(np.int64)
    trigger = hashes[at] >> np.uint64(16)
    return np.stack([owner, place, trigger.astype(np.int64), (around >> np.uint64(24)).astype(np.int64)])


def packed(table: np.ndarray, parts: int) -> pa.RecordBatch:
    """A batch's entries, one row for each part of the dictionary, with its columns one after the other.

    Of equal entries in the batch only those of the first text can matter to
    other batches. The later ones are known to be repeats and go to parts below
    zero, so an entry that very many texts have is no burden to its part.
    """
    if (np.diff(table[0]) < 0).any():
        table = table[:, np.argsort(table[0], kind="stable")]
    entry = mix(table[2].view(np.uint64) << np.uint64(16) ^ mix(table[3].view(np.uint64)))
    order = np.argsort(entry, kind="stable")
    fresh = np.r_[True, np.diff(entry[order]) != 0][: len(order)]
    first = table[0, order[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]]
    part = table[2] % parts
    later = order[table[0, order] > first]
    part[later] = -1 - table[0, later] % parts
    del entry, order, fresh, first, later  # a batch has millions of entries
    rows = np.argsort(part.astype(np.int16) if parts < 1 << 15 else part, kind="stable")
    part = part[rows]
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, np.int64)
    bodies = []
    for a, b in zip(edges, edges[1:], strict=False):
        body = table[: 2 if part[a] < 0 else 4].take(rows[a:b], 1)
        body[0, 1:] = np.diff(body[0])  # texts are in order: small steps take little room
        planes = body.view(np.uint8).reshape(-1, 8).T
        bodies.append(pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[edges[:-1]], pa.int64()), pa.array(np.diff(edges), pa.int64()), pa.array(bodies, pa.binary())], names=["part", "n", "body"])


def unpacked(n: int, body: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(body, 8 * n * columns, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    table = np.ascontiguousarray(planes.T).view(np.int64).reshape(columns, n)
    table[0] = table[0].cumsum()
    return table


def parse(match: int, parts: int):
    """A task function that gives each batch's entries, packed by part of the dictionary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for rows in text_slices(batch, 1):
                found.append(entries(rows.column(1).to_pylist(), match))
                found[-1][0] = rows.column(0).to_numpy()[found[-1][0]]
            table = np.concatenate(found, 1)
            del found
            yield packed(table, parts)

    return run


def match_entries(rows: pa.Table) -> pa.Table:
    """The entries of one part that are repeats, and those that may share some windows with a different entry.

    ``state`` is 0 for a repeat; else 1 if the bytes before the trigger are
    also those of another entry, 2 for the bytes after it, 3 for both.
    """
    known = rows["part"][0].as_py() < 0
    table = np.concatenate([unpacked(n, body, 2 if known else 4) for n, body in zip(rows["n"].to_pylist(), rows["body"].to_pylist(), strict=True)], 1)
    if known:
        state, kept = np.zeros(table.shape[1], np.int8), np.ones(table.shape[1], bool)
    else:
        table = table[:, np.lexsort((table[1], table[0], table[3], table[2]))]
        fresh = np.r_[True, (table[2:, 1:] != table[2:, :-1]).any(0)]
        repeat = table[0] > table[0][np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
        state, heads = np.zeros(table.shape[1], np.int8), np.flatnonzero(fresh)
        for bit, shift in ((1, 47), (2, 32)):
            side = table[1, heads] >> shift & 0x7FFF
            order = np.lexsort((side, table[2, heads]))
            same = (np.diff(table[2, heads][order]) == 0) & (np.diff(side[order]) == 0)
            state[heads[order[np.r_[False, same] | np.r_[same, False]]]] |= bit
        # An entry's own text can hold it again: all its places are as open as the first.
        state = np.where(repeat, 0, state[heads[np.cumsum(fresh) - 1]])
        kept = repeat | (state > 0)
    return pa.table({"id": table[0, kept], "position": (table[1, kept] & POSITION).astype(np.int32), "state": state[kept].astype(np.int32)})


def covered(length: int, positions: list[int] | None, match: int, least: int = 0, most: int | None = None) -> np.ndarray:
    """Which windows of a text of ``length`` bytes start ``least`` to ``most`` bytes before one of ``positions``."""
    steps, at = np.zeros(max(0, length - match + 1) + 1, np.int64), np.array(positions or [], np.int64)
    np.add.at(steps, np.clip(at - (match - TRIGGER if most is None else most), 0, len(steps) - 1), 1)
    np.add.at(steps, np.clip(at - least + 1, 0, len(steps) - 1), -1)
    return steps.cumsum()[:-1] > 0


def open_suffixes(match: int, parts: int):
    """A task function that gives the suffixes that entries alone don't decide, by the hash of their first bytes."""
    half = (match - TRIGGER) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for rows in text_slices(batch, "text"):
                for key, text, done, before, after in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "repeats", "before", "after")), strict=True):
                    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                    rest = covered(len(data), before, match, half) | covered(len(data), after, match, 0, match - TRIGGER - half)
                    at = np.flatnonzero(rest & ~covered(len(data), done, match))
                    if len(at):
                        suffix = RangeHashes(data).at(at, match)
                        found.append(np.stack([np.full(len(at), key), at, (suffix >> np.uint64(16)).astype(np.int64), (suffix & np.uint64(0xFFFF)).astype(np.int64)]))
            table = np.concatenate(found, 1)
            del found
            yield packed(table, parts)

    return run


def whole_characters(body: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone``, and the other bytes of each character that lost one."""
    starts = np.flatnonzero(np.frombuffer(body, np.uint8) & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(body)))


def cut(match: int, characters: bool = False):
    """A task function that removes the repeated bytes of each text, or the characters that hold any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in text_slices(whole, "text")):
            kept, removed, runs = [], [], []
            for text, done, single in zip(*(batch.column(c).to_pylist() for c in ("text", "repeats", "single")), strict=True):
                body = (text or "").encode("utf-8", "replace")
                windows = covered(len(body), done, match)
                windows[np.array(single or [], np.int64)] = True
                steps = np.zeros(len(body) + 1, np.int64)
                np.add.at(steps, np.flatnonzero(windows), 1)
                np.add.at(steps, np.flatnonzero(windows) + match, -1)
                gone = steps.cumsum()[:-1] > 0
                if characters and gone.any():
                    gone = whole_characters(body, gone)
                kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names[:-2]), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=[*batch.schema.names[:-2], "kept", "n_removed", "n_spans"])

    return run


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", match: int = 50, characters: bool = False) -> DataFrame:
    """Find the bytes of each text covered by ``match`` bytes that also start in a text with a smaller key.

    Returns the columns of ``df`` with ``kept`` (the remaining bytes, which may
    end inside a character, unless ``characters`` asks to remove whole ones), ``n_removed`` and ``n_spans`` (maximal removed
    runs). Texts are taken as UTF-8; matches never cross texts and are judged
    on the input, so what is removed does not depend on any order of work. Null
    and short texts lose nothing, nor do rows with a null key, which count as earlier than none;
    rows with the same key are one another's equals and do not count as earlier.
    """
    share_code(df)
    ids = F.col(f"`{key}`").cast("long").alias("id")
    total = df.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    parts, fields = max(64, total // PART_BYTES), "part long, n long, body binary"
    bodies = df.select(ids, F.col(f"`{text}`").alias("text")).where("id is not null")

    def matched(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part").applyInArrow(match_entries, "id long, position int, state int")

    def places(*states: int) -> Column:
        return F.collect_list(F.when(F.col("state").isin(*states), F.col("position")))

    found = materialize(matched(bodies.where(F.octet_length("text") >= match).mapInArrow(parse(match, parts), fields)).groupBy("id").agg(
        places(0).alias("repeats"), places(1, 3).alias("before"), places(2, 3).alias("after")), "entries")
    unsure = bodies.join(found.where(F.size("before") + F.size("after") > 0), "id")
    single = matched(unsure.mapInArrow(open_suffixes(match, parts), fields)).where("state = 0").groupBy("id").agg(F.collect_list("position").alias("single"))
    others = [c for c in df.columns if c != text]
    marks = found.select("id", "repeats").join(single, "id", "left").withColumnRenamed("id", "_id")
    whole = df.join(marks, F.col(f"`{key}`") == F.col("_id"), "left").select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`").alias("text"), "repeats", "single")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema.fields[:-2])
    return whole.mapInArrow(cut(match, characters), f"{columns}, kept binary, n_removed long, n_spans long")
