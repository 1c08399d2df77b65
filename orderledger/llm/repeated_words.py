"""Removal of long word sequences that occur more than once, by suffix trees built in parts.

Every run of ``match`` words starts a suffix of its text. In it, the position
whose first words have the smallest hash is its anchor, so equal runs have
equal anchors however their texts differ around them. Suffixes are dealt into
groups by the words that follow the anchor: three, or if too many suffixes
share these, six, twelve, or finally the whole run. So each group fits in
memory. Neighbouring suffixes with one anchor travel together, as one piece of
text.

Each group builds the suffix tree of its pieces from the root down. A suffix
that is alone below a node can't repeat and is left out at once; nodes that
still hold several suffixes at a depth of ``match`` words are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.hashing import BASE, INVERSE, WHITESPACE, RangeHashes, joined, mix, powers
from orderledger.llm.passages import smallest
from orderledger.llm.texts import chunks, share_code
from orderledger.sources.storage import materialize

PREFIXES = (3, 6, 12)
GROUP_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20
COUNTED_BYTES = 64 << 20
KNOWN_PIECES = 1_000_000
PIECES = "part long, n long, size long, body binary"
FOUND = "id long, mark long, start long, n long"


class WordHashes(RangeHashes):
    """Hashes of word ranges, from one hash for each word."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(INVERSE, len(self.sums))


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of ``data`` begins and ends, and its hash; no word crosses one of ``starts``."""
    inside = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    cuts = np.flatnonzero(edge)
    inner = starts[(starts > 0) & (starts < len(data))]
    both = np.unique(inner[inside[inner] & inside[inner - 1]])
    cuts = np.sort(np.r_[cuts, both, both])
    begin, end = cuts[::2], cuts[1::2]
    ranges = RangeHashes(data)
    return begin, end, mix((ranges.sums[end] - ranges.sums[begin]) * ranges.back[begin] + (end - begin).astype(np.uint64))


def windows_of(counts: np.ndarray, match: int) -> np.ndarray:
    """The word positions where ``match`` words of one text follow, given the number of words of each text."""
    rest = np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())
    return np.flatnonzero(rest >= match)


def prefix_keys(hashes: WordHashes, at: np.ndarray, match: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The anchor of each window, and the hashes of the words after it by prefix length, then of the window itself."""
    n = len(hashes.sums) - PREFIXES[0]
    scores = hashes.at(np.arange(max(0, n)), PREFIXES[0]) & ~np.uint64(0xFFFFFFFF) | np.arange(max(0, n), dtype=np.uint64)
    anchor = (smallest(scores, match - PREFIXES[-1] + 1)[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return anchor, [*(hashes.at(anchor, k) for k in PREFIXES), hashes.at(at, match)]


def part_of(keys: list[np.ndarray], crowded: list[np.ndarray], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each window, and which prefix length decides it: the first whose group isn't crowded."""
    part = (keys[-1] % np.uint64(parts)).astype(np.int64)
    level = np.full(len(part), len(keys) - 1)
    for k in reversed(range(len(keys) - 1)):
        own = (keys[k] % np.uint64(parts)).astype(np.int64)
        fits = ~np.isin(own, crowded[k])
        part, level = np.where(fits, own, part), np.where(fits, k, level)
    return part, level


def count_groups(match: int, parts: int):
    """A task function that counts the windows of possible groups, by prefix length, and of all (level -1).

    A group that holds less than two even shares of what a task counts at a
    time is left out. So all its missing counts make less than two even shares
    of the whole, and one that holds four can't be overlooked.
    """
    def totals(codes: list[np.ndarray], counts: list[np.ndarray], windows: int) -> pa.RecordBatch:
        code, at = np.unique(np.concatenate(codes), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        large = n * parts >= 2 * windows
        level, part = np.divmod(code[large], parts)
        columns = np.r_[-1, level], np.r_[0, part], np.r_[windows, n[large]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["level", "part", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, windows, size = [], [], 0, 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for begin, end in chunks(texts):
                data, starts = joined(texts[begin:end])
                first, _, words = split_words(data, starts)
                at = windows_of(np.diff(np.searchsorted(first, starts)), match)
                if not len(at):
                    continue
                _, keys = prefix_keys(WordHashes(words), at, match)
                for k in range(len(PREFIXES)):
                    code, n = np.unique((keys[k] % np.uint64(parts)).astype(np.int64) + k * parts, return_counts=True)
                    codes.append(code), counts.append(n)
                windows, size = windows + len(at), size + len(data)
                if size > COUNTED_BYTES:
                    yield totals(codes, counts, windows)
                    codes, counts, windows, size = [], [], 0, 0
        if codes:
            yield totals(codes, counts, windows)

    return run


def packed(table: np.ndarray, bodies: list[bytes]) -> pa.RecordBatch:
    """One row for each group: columns of ``table`` (group, id, mark, start, windows, bytes), then the texts."""
    order = np.argsort(table[0], kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(table[0, order]) != 0, True]) if len(order) else np.zeros(1, np.int64)
    rows = []
    for a, b in zip(edges, edges[1:], strict=False):
        own = order[a:b]
        body = table[1:, own].tobytes() + b"".join([bodies[i] for i in own.tolist()])
        rows.append((table[0, own[0]], b - a, len(body), pa.compress(body, "zstd", asbytes=True)))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "n", "size", "body"])


def pieces(match: int, parts: int, crowded: list[np.ndarray]):
    """A task function that cuts texts into pieces, packed by group.

    Two equal pieces tell their group all that a third could, so a task sends
    no more; the others are known to repeat and go to groups below zero, which
    only pass them on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        tables, bodies, size = [], [], 0
        for batch in batches:
            ids, marks, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            for begin, end in chunks(texts):
                data, starts = joined(texts[begin:end])
                first, last, words = split_words(data, starts)
                bounds = np.searchsorted(first, starts)
                at = windows_of(np.diff(bounds), match)
                if not len(at):
                    continue
                hashes = WordHashes(words)
                anchor, keys = prefix_keys(hashes, at, match)
                part, level = part_of(keys, crowded, parts)
                alone = level == len(PREFIXES)
                opens = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(anchor) != 0) | alone[1:] | alone[:-1]])
                n, head = np.diff(opens, append=len(at)), at[opens]
                whole, at_hash, times = np.unique(hashes.at(head, n + match - 1) + n.astype(np.uint64), return_inverse=True, return_counts=True)
                before = np.fromiter(map(seen.get, whole.tolist(), repeat(0)), np.int64, len(whole))
                if len(seen) > KNOWN_PIECES:
                    seen.clear()
                seen.update(zip(whole.tolist(), np.minimum(before + times, 2).tolist(), strict=True))
                order = np.argsort(at_hash, kind="stable")
                nth = np.empty(len(order), np.int64)
                nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(times) - times, times)
                known = nth + before[at_hash] >= 2
                text = np.searchsorted(bounds, head, "right") - 1
                a, b = first[head], last[head + n + match - 2]
                group, length = np.where(known, -1 - marks[begin + text] % parts, part[opens]), np.where(known, 0, b - a)
                tables.append(np.stack([group, ids[begin + text], marks[begin + text], head - bounds[text], n, length]))
                raw = data.tobytes()
                bodies += [raw[x:y] for x, y in zip(a.tolist(), (a + length).tolist(), strict=True)]
                size += int(length.sum())
                if size > BLOCK_BYTES:
                    yield packed(np.concatenate(tables, 1), bodies)
                    tables, bodies, size = [], [], 0
        if tables:
            yield packed(np.concatenate(tables, 1), bodies)

    return run


def several(path: np.ndarray) -> np.ndarray:
    """Which suffixes share their node of the tree with another."""
    order = np.argsort(path)
    same = path[order[1:]] == path[order[:-1]]
    out = np.zeros(len(path), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def repeated(match: int):
    """A function that gives the suffixes of one group that share their first ``match`` words with another."""
    def run(rows: pa.Table) -> pa.Table:
        tables, values, known = [], [np.zeros(0, np.uint64)], rows["part"][0].as_py() < 0
        for n, size, body in zip(*(rows[c].to_pylist() for c in ("n", "size", "body")), strict=True):
            raw = pa.decompress(body, size, "zstd", asbytes=True)
            tables.append(np.frombuffer(raw, np.int64, 5 * n).reshape(5, n))
            if not known:
                values.append(split_words(np.frombuffer(raw, np.uint8, offset=40 * n), np.r_[0, np.cumsum(tables[-1][4])])[2])
        table = np.concatenate(tables, 1)
        if not known:
            n = table[3]
            owner, sizes = np.repeat(np.arange(len(n)), n), n + match - 1
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            at, hashes = (np.cumsum(sizes) - sizes)[owner] + offset, WordHashes(np.concatenate(values))
            path, depth = np.zeros(len(at), np.uint64), 0
            for below in (match // 3, match):
                path = mix(path + hashes.at(at + depth, below - depth))
                shared = several(path)
                at, path, owner, offset, depth = at[shared], path[shared], owner[shared], offset[shared], below
            opens = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)][: len(owner)])
            table = np.stack([*table[:2, owner[opens]], table[2, owner[opens]] + offset[opens], np.diff(opens, append=len(owner))])
        return pa.table({c: table[i] for i, c in enumerate(("id", "mark", "start", "n"))})

    return run


def cut(match: int):
    """A task function that removes the found word ranges from each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("_text", "_starts", "_sizes")), strict=True):
                words = (text or "").encode("utf-8", "replace").split()  # at the same blanks as split_words
                total.append(len(words))
                if starts:
                    steps, at = np.zeros(len(words) + 1, np.int64), np.array(starts)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + np.array(sizes) + match - 1, -1)
                    words = [words[i] for i in np.flatnonzero(steps.cumsum()[:-1] == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=[batch.schema.names[0], "kept", "n_words", "n_removed"])

    return run


def remove_repeated_words(df: DataFrame, key: str = "doc_id", text: str = "text", match: int = 35) -> DataFrame:
    """Remove every word that lies in ``match`` consecutive words which also start anywhere else, in any text.

    Words are runs of characters other than ASCII blanks, compared unchanged;
    all copies go, and repeats are judged on the input, not on what is left.
    Returns, for every row, ``key``, ``kept`` (the words left, joined by one
    space), ``n_words`` and ``n_removed``. Null texts have no words. Rows may
    share a key or have none: each row's text is compared with all others.
    ``match`` is at least 13.
    """
    rows = share_code(df).select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string").alias("_text")).withColumns(
        {"_id": F.xxhash64(F.lit(1), F.col(f"`{key}`")), "_mark": F.xxhash64("_text")})
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = max(64, total // GROUP_BYTES)
    long = rows.where(F.octet_length("_text") >= 2 * match - 1)
    sizes = long.select("_text").mapInArrow(count_groups(match, parts), "level long, part long, n long").groupBy("level", "part").agg(F.sum("n").alias("n"))
    # A crowded group holds several even shares of all windows, so there are fewer of them than groups.
    sizes = materialize(sizes, "prefix-counts")
    windows = sizes.where("level = -1").agg(F.sum("n")).first()[0] or 0
    heavy = sizes.where((F.col("level") >= 0) & (F.col("n") * parts >= 2 * windows)).collect()
    crowded = [np.array([r["part"] for r in heavy if r["level"] == k], np.int64) for k in range(len(PREFIXES))]
    found = long.select("_id", "_mark", "_text").mapInArrow(pieces(match, parts, crowded), PIECES).groupBy("part").applyInArrow(repeated(match), FOUND)
    ranges = materialize(found.groupBy("id", "mark").agg(F.collect_list("start").alias("_starts"), F.collect_list("n").alias("_sizes")), "repeats")
    whole = rows.join(ranges, (F.col("_id") == F.col("id")) & (F.col("_mark") == F.col("mark")), "left").select(f"`{key}`", "_text", "_starts", "_sizes")
    return whole.mapInArrow(cut(match), f"`{key}` {whole.schema[0].dataType.simpleString()}, kept string, n_words long, n_removed long")
