"""Alignment of the tokens that two tokenizers give for the same text.

Rows are shuffled by their whole text, so each distinct text is tokenized and
aligned once however many rows hold it. Both sides cut a text's bytes into
tokens; the places where either side ends cut it into stretches that belong to
one token on each side, and these are the links. All texts of a batch are
aligned at once, as arrays over their bytes.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import map_texts, share_code
from orderledger.llm.tokens import text_encoder
from orderledger.operators.skew import skew_split_join
from orderledger.sources.storage import materialize

MARK = "▁"
SPACE_RUN = re.compile(r"\s\s| $")
CUTS = re.compile(r"(?<! ) (?=\S)")
FREQUENT_PAIRS = 200_000
KEPT_WORDS = 150_000


class Pieces:
    """Ids by a SentencePiece model. No piece joins a character and a space after it, so words are remembered."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else name.replace(MARK, " ").encode()
            for i, name in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.words: dict[str, bytes | None] = {}

    def learn(self, words: list[str]) -> None:
        """Remember the packed ids of words, each with a space before it; ``None`` where they don't give it back."""
        for word, ids in zip(words, self.model.encode(words, num_threads=1), strict=True):
            whole = b"".join([self.bytes[i] for i in ids]) == (" " + word).encode("utf-8", "replace")
            self.words[word] = array("I", ids).tobytes() if whole else None

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Packed ids of each text after a space; ``None`` for texts that are null, empty or not given back."""
        # A text without neighbouring blanks can be cut at every space, the fastest way.
        cut = [CUTS.split(" " + t) if SPACE_RUN.search(" " + t) else (" " + t).split(" ") for t in (t or "" for t in texts)]
        # The space before the text belongs to its first word.
        cut = [[c[0][1:], *c[1:]] if c[0] else c[1:] for c in cut]
        new = set(chain.from_iterable(cut)) - self.words.keys()
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set(chain.from_iterable(cut))
        self.learn(list(new))
        found = [[self.words[w] for w in words] for words in cut]
        return [b"".join(f) if t and None not in f else None for t, f in zip(texts, found, strict=True)]


class Aligner:
    """Alignments by a byte-level ``tokenizers`` file and a SentencePiece model."""

    def __init__(self, left: str, right: str):
        self.left, self.right = text_encoder(left), Pieces(right)
        if not self.left.plain:
            raise ValueError(f"{left} is no plain byte-level vocabulary")
        self.n_right = len(self.right.bytes)
        self.n_left = max(self.left.token_bytes) + 1
        self.left_sizes = np.array([len(self.left.token_bytes.get(i, b"")) for i in range(self.n_left)])
        self.right_sizes = np.array([len(b) for b in self.right.bytes])
        # How each id is written in a list of groups: inside its side of a group, and at its end.
        self.names = [f"{i}{end}" for n, ends in ((self.n_left, ",|"), (self.n_right, ",;")) for end in ends for i in range(n)]

    def align(self, texts: list[str]) -> list[list]:
        """Columns of numbers of tokens, groups and links, the groups' digest, and the linked pairs with how often each occurs."""
        rights = self.right.encode(texts)
        good = [i for i, ids in enumerate(rights) if ids is not None]
        rows: list[tuple] = [(0, 0, 0, 0, "", [], [])] * len(texts)
        if not good:
            return [list(c) for c in zip(*rows, strict=True)]
        lefts = [self.left.plain.encode_to_numpy(" " + texts[i], allowed_special=set(), disallowed_special=()) for i in good]
        a, b = np.concatenate(lefts).astype(np.int64), np.frombuffer(b"".join([rights[i] for i in good]), "<u4").astype(np.int64)
        ends_a, ends_b = np.cumsum(self.left_sizes[a]), np.cumsum(self.right_sizes[b])
        text_a = np.cumsum([len(x) for x in lefts])
        text_end = ends_a[text_a - 1]
        is_a, is_b = np.zeros(ends_a[-1] + 1, np.int64), np.zeros(ends_a[-1] + 1, np.int64)
        is_a[ends_a], is_b[ends_b] = 1, 1
        before_a, before_b, both = np.cumsum(is_a), np.cumsum(is_b), np.flatnonzero(is_a & is_b)

        # Each stretch up to the next end of either side links one token of each.
        links = np.flatnonzero(is_a | is_b)
        text = np.searchsorted(text_end, links)
        pair = a[before_a[links - 1]] * self.n_right + b[before_b[links - 1]]
        codes, times = np.unique(text * (self.n_left * self.n_right) + pair, return_counts=True)
        owner, codes = np.divmod(codes, self.n_left * self.n_right)
        bounds = np.searchsorted(owner, np.arange(len(good) + 1))

        # The list of groups holds each group's tokens of one side, then those of the other.
        opens = np.r_[0, both]
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[opens[group_a]]] = a + self.n_left * is_b[ends_a]
        order[np.arange(len(b)) + before_a[both[group_b]]] = b + 2 * self.n_left + self.n_right * is_a[ends_b]
        names = [self.names[i] for i in order.tolist()]
        text_b, groups = before_b[text_end], np.searchsorted(both, text_end, "right")
        n_links = np.bincount(text, minlength=len(good))
        sizes = [np.diff(x, prepend=0).tolist() for x in (text_a, text_b, groups)]
        at = 0
        for k, i in enumerate(good):
            end = at + sizes[0][k] + sizes[1][k]
            digest = hashlib.sha256("".join(names[at:end])[:-1].encode()).hexdigest()
            own = slice(bounds[k], bounds[k + 1])
            rows[i] = (*(s[k] for s in sizes), int(n_links[k]), digest, codes[own], times[own])
            at = end
        return [list(c) for c in zip(*rows, strict=True)]


@lru_cache(maxsize=2)
def aligner(left: str, right: str) -> Aligner:
    """One aligner for each pair of files in a worker process, shared by its tasks."""
    return Aligner(left, right)


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def align_texts(df: DataFrame, left: str, right: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the alignment of each text, with its linked pairs (left id times right vocabulary size, plus right id)."""
    return map_texts(df, keep, text, ALIGNED, lambda: lambda texts: aligner(left, right).align(texts))


def pair_sums(texts: DataFrame, n_right: int) -> DataFrame:
    """``n_best`` and ``count_sum`` of each text ``id``, from its pairs and how many rows hold each pair.

    The pairs that make up most links are few, at most ``FREQUENT_PAIRS``, and
    their counts are broadcast; only links of other pairs are shuffled. A text
    holds a pair once, so none of those is heavy.
    """
    counts = materialize(texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n")), "pair-counts")
    by_left = counts.groupBy(F.floor(F.col("pair") / n_right).alias("left")).agg(F.max("n").alias("most"))
    usual = materialize(counts.withColumn("left", F.floor(F.col("pair") / n_right)).join(by_left, "left").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    frequent = F.col("n") * FREQUENT_PAIRS > usual.select(F.sum("n")).scalar()
    links = texts.select("id", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("id", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    head = F.broadcast(usual.where(frequent))
    found = links.join(head, "pair").unionByName(links.join(head, "pair", "left_anti").join(usual.where(~frequent), "pair"))
    return found.groupBy("id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))


def compare_tokenizers(df: DataFrame, left: str, right: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual its linked pairs are over all rows.

    ``left`` is a byte-level ``tokenizers`` file, ``right`` a SentencePiece
    model; both read the text after a space. Returns, for every row, ``key``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between common
    boundaries), ``n_links`` (pairs of tokens that share a byte), ``n_best``
    (links to the partner that most rows link the left id with, ties
    included), ``count_sum`` (over links, how many rows hold the pair) and
    ``groups_sha256``. A text that is null, empty or not given back by both
    tokenizers has zeros and an empty digest. Repeated keys stay separate rows.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = materialize(df.select(F.col(f"`{key}`"), F.sha2(body, 256).alias("digest")), "text-digests")
    distinct = share_code(df).select(body.alias("text")).groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    aligned = align_texts(distinct, left, right, ["digest", "copies"])
    texts = materialize(aligned.withColumn("id", F.monotonically_increasing_id()), "alignments")
    sums = pair_sums(texts, Pieces(right).model.get_piece_size())
    measured = texts.drop("pairs", "times", "copies").join(sums, "id", "left").na.fill(0, ["n_best", "count_sum"])
    return skew_split_join(rows, measured, "digest").select(f"`{key}`", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
