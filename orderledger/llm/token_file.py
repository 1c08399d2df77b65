"""A compressed file format for token ids: adaptive range coding with mixed predictions.

A file row, a segment, holds whole texts: their keys and lengths, then their
ids in blocks. Each block starts with an empty model, has its own checksum and
can be decoded alone. For every id the model has three predictions: the id that
last followed the same two ids, the one that last followed the same single id,
and the frequencies of the block's ids so far. How often each was right, at the
present confidence of the first two, sets its weight in the coder's range. An
id that the frequencies do not hold yet is written as a number.

A block is cut into runs of consecutive ids, which share the block's model and
have a range coder each. The runs of many blocks advance side by side, one id at
a time, so every step is a few array operations over all runs. The guesses
follow every step; frequencies are counted anew after steps that lie further and
further apart, and stay as they are in between.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderledger.llm.texts import chunks, share_code
from orderledger.llm.tokens import text_encoder
from orderledger.sources.storage import materialize

BLOCK = 8192
RUNS = 32  # of each block
GROUP = 128  # blocks coded side by side
SEGMENT_CHARS = 12 << 20
CONTEXTS = 1 << 12
LEARN = frozenset((1, 2, 4, 8, 16, 32, 64, 128))  # steps before which the frequencies are counted anew
DOUBLE, SINGLE, SEEN, NEW = range(4)  # how an id is told: by either guess, by its frequency, or as a number
KIND = np.array([NEW, SEEN, SINGLE, SINGLE, DOUBLE, DOUBLE, DOUBLE, DOUBLE])  # by: double guess right, single guess right, seen
# How many guesses of each kind were right in a row, up to 3, as 4 * double + single: the next by the last, and by whether either is right now.
TRUST = np.array([4 * double * min(t // 4 + 1, 3) + single * min(t % 4 + 1, 3) for t in range(16) for double in (0, 1) for single in (0, 1)], np.uint8)
KIND_BITS, ID_BITS, LOW_BITS, WORD_BITS = 12, 16, 30, 32
WORD = (1 << WORD_BITS) - 1
HEAD = struct.Struct("<4sII")
MAGIC = b"IDS2"


class RangeCoder:
    """One range coder for each run, all advanced together; decodes if it is given the runs' words and how many each has.

    An id takes at most 28 bits, so one word of 32 bits an id is enough to widen a range again.
    """

    def __init__(self, runs: int, width: int, words: np.ndarray | None = None, sizes: np.ndarray | None = None):
        self.range, self.low = np.full(runs, 1 << LOW_BITS + WORD_BITS, np.int64), np.zeros(runs, np.int64)
        self.reads, room = words is not None, width + 1 if sizes is None else int(sizes.max()) + 2
        self.words = np.zeros((runs, room), np.int64)
        self.flat, self.at = self.words.reshape(-1), np.arange(runs) * room
        if self.reads:
            self.words[np.arange(room) < sizes[:, None]] = words
            self.flat[:-1] = self.flat[:-1] << LOW_BITS | self.flat[1:] >> WORD_BITS - LOW_BITS
            self.low = self.flat[self.at]  # from here on, how far the code lies above the range's lower end
            self.at += 1
            self.flat &= WORD

    def kind(self, bounds: np.ndarray, at: np.ndarray, kind: np.ndarray | None) -> np.ndarray:
        """Write ``kind``, or read it, for every run; kind k has the part from ``bounds[at + k]`` to the next bound."""
        self.range >>= KIND_BITS
        if kind is None:
            kind = (self.low >= bounds[at + 1] * self.range).astype(np.int64)
            kind += self.low >= bounds[at + 2] * self.range
            kind += self.low >= bounds[at + 3] * self.range
        at = at + kind
        begin = bounds[at]
        self.low += begin * (-self.range if self.reads else self.range)
        self.range *= bounds[at + 1] - begin
        return kind

    def place(self, runs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """The size of one of ``total`` equal parts of some runs' ranges, and the part that holds the code."""
        part = self.range[runs] // total
        return part, np.minimum(self.low[runs] // part, total - 1) if self.reads else part

    def narrow(self, runs: np.ndarray, part: np.ndarray, first: np.ndarray, many: np.ndarray | int) -> None:
        """Keep ``many`` parts from ``first`` on."""
        self.low[runs] += first * (-part if self.reads else part)
        self.range[runs] = part * many

    def widen(self) -> None:
        """Move a word out of, or into, the ranges that have become small."""
        if self.reads:
            np.minimum(self.low, self.range - 1, out=self.low)  # only damaged words lie outside
        runs = (self.range < 1 << LOW_BITS).nonzero()[0]
        at, low = self.at[runs], self.low[runs]
        if self.reads:
            self.low[runs] = low << WORD_BITS | self.flat.take(at, mode="clip")
        else:
            self.flat[at] = low >> LOW_BITS
            self.low[runs] = (low & (1 << LOW_BITS) - 1) << WORD_BITS
        self.range[runs] <<= WORD_BITS
        self.at[runs] = at + 1

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of all runs, one run after another, and how many each has."""
        self.flat[self.at] = self.low + (1 << LOW_BITS) - 1 >> LOW_BITS
        sizes = self.at % self.words.shape[1] + 1
        words = self.words[np.arange(self.words.shape[1]) < sizes[:, None]]
        while (carry := words >> WORD_BITS).any():  # never from a run's first word
            words &= WORD
            words[:-1] += carry[1:]
        return words.astype("<u4"), sizes


class Frequencies:
    """How often each id and each kind came up so far in each of some blocks."""

    def __init__(self, blocks: int, width: int, by_id: bool):
        self.blocks, self.steps, self.n = blocks, 0, 1
        self.block = np.repeat(np.arange(blocks), RUNS)
        self.kinds = np.ones((blocks * 16, 4), np.int64)
        self.told = np.zeros((width, blocks * RUNS), np.int64)
        # An id's first place among the sorted ids and its count: by id to write, by each of its places to read.
        self.by_id = np.zeros(blocks << ID_BITS, np.uint32) if by_id else None
        self.by_place = np.full(blocks, 1 << 32)
        self.count_kinds()

    def count_kinds(self) -> None:
        upto = self.kinds.cumsum(1)
        bounds = np.zeros((len(upto), 5), np.int64)
        bounds[:, 1:] = upto * ((1 << KIND_BITS) - 4) // upto[:, -1:] + np.arange(1, 5)
        self.bounds = bounds.reshape(-1)

    def learn(self, ids: np.ndarray) -> None:
        """Count all ids so far, given with one row for each step."""
        self.kinds += np.bincount(self.told[self.steps : len(ids)].reshape(-1), minlength=self.kinds.size).reshape(-1, 4)
        self.count_kinds()
        self.steps, self.n = len(ids), len(ids) * RUNS
        places = np.sort(ids.reshape(-1, self.blocks, RUNS).transpose(1, 0, 2).reshape(self.blocks, self.n), kind="stable").reshape(-1)
        begins = np.ones(len(places), bool)
        np.not_equal(places[1:], places[:-1], out=begins[1:])
        begins[:: self.n] = True
        starts = begins.nonzero()[0]
        many, (block, first), own = np.diff(starts, append=len(places)), np.divmod(starts, self.n), places[starts]
        if self.by_id is not None:
            self.by_id[own * np.int64(self.blocks) + block] = first << 16 | many
        else:
            self.by_place = np.repeat(many << 32 | first << 16 | own, many)


def code_blocks(coder: RangeCoder, blocks: int, width: int, ids: np.ndarray | None) -> np.ndarray:
    """Code blocks of ``RUNS`` runs of ``width`` ids: those of ``ids``, one row for each step, or those the coder reads."""
    out = np.zeros((width, blocks * RUNS), np.uint16) if ids is None else ids
    seen = Frequencies(blocks, width, ids is not None)
    of_kind = seen.block * 16
    # All blocks' guesses for a context lie together, as common ones are used by all.
    singles, doubles = np.zeros((2, CONTEXTS * blocks), np.uint16)
    trust = np.zeros(blocks * RUNS, np.uint8)
    one = two = np.zeros(blocks * RUNS, np.int64)
    for t in range(width):
        if t in LEARN:
            seen.learn(out[:t])
        at_single = (one & CONTEXTS - 1) * blocks + seen.block
        at_double = ((one * 40503 ^ two * 60493) >> 2 & CONTEXTS - 1) * blocks + seen.block
        single, double = singles[at_single].astype(np.int64), doubles[at_double].astype(np.int64)
        context = of_kind + trust
        if ids is None:
            kind = coder.kind(seen.bounds, context * 5, None)
            value = np.where(kind == DOUBLE, double, single)
        else:
            value = out[t].astype(np.int64)
            entry = seen.by_id[value * blocks + seen.block]
            right = [x.view(np.uint8) for x in (double == value, single == value, entry > 0)]
            kind = coder.kind(seen.bounds, context * 5, KIND[right[0] << 2 | right[1] << 1 | right[2]])
        seen.told[t] = context * 4 + kind
        runs = (kind == SEEN).nonzero()[0]
        part, place = coder.place(runs, seen.n)
        if ids is None:
            found = seen.by_place[seen.block[runs] * seen.n + place]
            value[runs] = found & 0xFFFF
            coder.narrow(runs, part, found >> 16 & 0xFFFF, found >> 32)
        else:
            found = entry[runs].astype(np.int64)
            coder.narrow(runs, part, found >> 16, found & 0xFFFF)
        runs = (kind == NEW).nonzero()[0]
        part, place = coder.place(runs, 1 << ID_BITS)
        if ids is None:
            value[runs] = place
        coder.narrow(runs, part, value[runs], 1)
        coder.widen()
        if ids is None:
            out[t] = value
        trust = TRUST[trust << 2 | (double == value).view(np.uint8) << 1 | (single == value).view(np.uint8)]
        singles[at_single] = doubles[at_double] = value
        one, two = value, one
    return out


def groups(n: int) -> Iterator[tuple[int, int, int]]:
    """Where each group of blocks begins among ``n`` ids, how many blocks it has, and the ids of each run."""
    whole = n // BLOCK
    for block in range(0, whole, GROUP):
        yield block * BLOCK, min(GROUP, whole - block), BLOCK // RUNS
    if n % BLOCK:
        yield whole * BLOCK, 1, -(-(n % BLOCK) // RUNS)


def write_segment(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as a header, the checksum of each block, the number of words of each run, and the runs."""
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError("ids must be below 65,536")
    sums = [crc32(ids[i : i + BLOCK].astype("<u4", copy=False)) for i in range(0, len(ids), BLOCK)]
    sizes, body = [], []
    for begin, blocks, width in groups(len(ids)):
        dealt = np.zeros(blocks * RUNS * width, np.uint16)  # the last runs may end in zeros
        own = ids[begin : begin + len(dealt)]
        dealt[: len(own)] = own
        coder = RangeCoder(blocks * RUNS, width)
        code_blocks(coder, blocks, width, np.ascontiguousarray(dealt.reshape(-1, width).T))
        words, many = coder.finish()
        sizes.append(many.astype("<u2").tobytes())
        body.append(words.tobytes())
    return b"".join([HEAD.pack(MAGIC, len(ids), BLOCK), np.array(sums, "<u4").tobytes(), *sizes, *body])


def read_segment(segment: bytes) -> np.ndarray:
    """The ids of a segment; a block whose checksum is wrong raises ``ValueError``."""
    magic, n, block = HEAD.unpack_from(segment)
    if magic != MAGIC or block != BLOCK:
        raise ValueError("not a segment of token ids")
    blocks, ids = -(-n // BLOCK), np.zeros(n, "<u4")
    sums = np.frombuffer(segment, "<u4", blocks, HEAD.size)
    sizes = np.frombuffer(segment, "<u2", blocks * RUNS, HEAD.size + sums.nbytes).astype(np.int64)
    words, run, word = np.frombuffer(segment, "<u4", -1, HEAD.size + sums.nbytes + 2 * len(sizes)), 0, 0
    for begin, many, width in groups(n):
        own = sizes[run : run + many * RUNS]
        coder = RangeCoder(len(own), width, words[word : word + own.sum()], own)
        out = code_blocks(coder, many, width, None).T.reshape(-1)
        ids[begin : begin + len(out)] = out[: n - begin]
        run, word = run + len(own), word + own.sum()
    for i, expected in enumerate(sums.tolist()):
        if crc32(ids[i * BLOCK : (i + 1) * BLOCK]) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids


def write_token_file(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Write all texts' ids, in ascending order of ``key``, to a new folder and return its segments.

    Each text's ids are followed by ``end_id``; a null or empty text has only
    that. A segment has its place in the order (``part``, ``segment``), the
    texts' keys and lengths, and the coded ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, end = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, np.uint32(end_id).tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in chunks(texts, SEGMENT_CHARS):
                coded = [encoder.encode(t) + end for t in texts[a:b]]
                body = write_segment(np.frombuffer(b"".join(coded), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([number]), pa.array([keys.slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())), pa.array([body], pa.binary())],
                    names=["part", "segment", "keys", "lengths", "body"])
                number += 1

    rows = share_code(df).select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")).orderBy(key)
    return materialize(rows.mapInArrow(encode, "part long, segment long, keys array<long>, lengths array<long>, body binary"), "token-file")


def read_token_file(segments: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per text, from the file alone: ``start`` (ids before it), ``n_tokens`` and ``ids``, packed as unsigned 32-bit integers."""
    inner = segments.withColumn("n", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
    parts = inner.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = inner.select("part", "segment", within.alias("within")).join(earlier, "part").select("part", "segment", (F.col("within") + F.col("before")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, lengths, body in zip(*(batch.column(c) for c in ("first", "keys", "lengths", "body")), strict=True):
                ids, sizes = read_segment(body.as_py()).tobytes(), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                parts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.as_py(), pa.int64()), pa.array(first.as_py() + ends - sizes), pa.array(sizes), pa.array(parts, pa.binary())],
                    names=[key, "start", "n_tokens", "ids"])

    return share_code(segments).join(starts, ["part", "segment"]).select("first", "keys", "lengths", "body").mapInArrow(
        decode, f"`{key}` long, start long, n_tokens long, ids binary")
