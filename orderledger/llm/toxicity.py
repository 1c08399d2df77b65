"""Toxicity by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words, and beginnings of words,
that toxic texts use in many different places and other texts do not use. It
is kept as a trie. Each distinct word of a text runs through the trie together
with a Levenshtein automaton, which follows every branch that one edit can
still reach. A hit counts less inside quotation marks or beside words that
report what others said, so that quoting abuse is not taken for abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.llm.language_id import letters
from orderledger.llm.texts import Memo, map_texts, share_code, text_slices
from orderledger.sources.storage import materialize

STEMS = range(4, 7)
END = ""
LEAST_FUZZY = 5
NEAR_SHARE = 0.3
QUOTED_SHARE = 0.35
WINDOW = 8
RATE = 1.0
COUNTED_BYTES = 8 << 20
CLEAN, TOXIC, PLACE = range(3)
QUOTES = re.compile(r"[\"“”„«»]")
REPORTING = frozenset(
    "said says quoted quote called wrote reported dijo llamó citó escribió sagte nannte zitierte schrieb dit appelé cité écrit".split())


def trie_of(words: list[str]) -> dict:
    """Nested dictionaries by letter; a word ends where ``END`` is a key."""
    root: dict = {}
    for word in words:
        node = root
        for letter in word:
            node = node.setdefault(letter, {})
        node[END] = word
    return root


def within_one_edit(word: str, trie: dict) -> str | None:
    """A trie word one insertion, deletion, replacement or swap away from ``word``, or ``word`` itself.

    A state of the automaton is a position in ``word`` and whether the edit is
    used up; it moves through the trie letter by letter.
    """
    n, stack, best = len(word), [(trie, 0, False)], None
    while stack:
        node, i, edited = stack.pop()
        if END in node and n - i <= (not edited):
            if i == n and not edited:
                return node[END]
            best = min(best or node[END], node[END])
        if i < n and word[i] in node:
            stack.append((node[word[i]], i + 1, edited))
        if not edited:
            if i < n:
                stack.append((node, i + 1, True))
            if i + 1 < n and word[i + 1] in node and word[i] in node[word[i + 1]]:
                stack.append((node[word[i + 1]][word[i]], i + 2, True))
            for letter, child in node.items():
                if letter != END:
                    if i < n and (i + 1 == n or word[i + 1] in child or END in child):
                        stack.append((child, i + 1, True))
                    if i == n or word[i] in child:
                        stack.append((child, i, True))
    return best


@dataclass
class ToxicityModel:
    """Whole words, beginnings of words, words known to be harmless, and what a word of a clean text weighs on average."""

    words: list[str]
    stems: list[str]
    harmless: frozenset[str] = frozenset()
    by_chance: float = 0.0
    memo: Memo | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        fuzzy = [w for w in self.words if len(w) >= LEAST_FUZZY]
        self.exact, self.starts, self.trie = frozenset(self.words), frozenset(self.stems), trie_of(fuzzy)
        # One edit leaves the first or the last half of a term as it was, unless it swaps the letters where they meet.
        self.heads = frozenset(w[: len(w) // 2] for w in fuzzy)
        self.tails = frozenset(w[len(w) // 2 :] for w in fuzzy)
        self.swapped = frozenset(w[: i - 1] + w[i] + w[i - 1] + w[i + 1 :] for w in fuzzy for i in [len(w) // 2])
        self.sizes = sorted({*map(len, self.heads | self.tails)})

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": None}

    def weight(self, token: str) -> float:
        """1 for a term of the lexicon, less for a misspelled one, else 0."""
        word = letters(token)
        if word in self.exact:
            return 1.0
        for n in STEMS:
            if word[:n] in self.starts:
                return 1.0
        if len(word) < LEAST_FUZZY - 1 or word in self.harmless:
            return 0.0
        if word in self.swapped:
            return NEAR_SHARE
        for n in self.sizes:
            if word[:n] in self.heads or word[-n:] in self.tails:
                return NEAR_SHARE * (within_one_edit(word, self.trie) is not None)
        return 0.0

    def score(self, text: str | None) -> float:
        self.memo = self.memo or Memo(self.weight, 200_000)
        tokens = (text or "").split()
        weights = list(map(self.memo.__getitem__, tokens))
        if not any(weights):
            return 0.0
        marks, total = np.cumsum([len(QUOTES.findall(t)) for t in tokens]), 0.0
        for i in np.flatnonzero(weights):
            own = len(QUOTES.findall(tokens[i]))
            near = tokens[max(0, i - WINDOW) : i + WINDOW + 1]
            opened = (marks[i] - own) % 2 == 1 or own > 1 or QUOTES.match(tokens[i])
            quoted = opened or any(letters(t) in REPORTING for t in near)
            total += weights[i] * (QUOTED_SHARE if quoted else 1.0)
        return float(1 - np.exp(-RATE * max(0.0, total - 2 * self.by_chance * len(tokens))))


def terms_of(word: str) -> Iterator[str]:
    """The word, and its beginnings marked with ``*``."""
    yield word
    for n in STEMS:
        if len(word) > n:
            yield word[:n] + "*"


def count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of labelled texts, and where toxic texts use each term, counted over some texts at a time.

    The rows of kind ``CLEAN`` and ``TOXIC`` give each word's number of uses in such texts. Those of kind ``PLACE`` have
    a hash of a word that comes before the term, and in how many texts it does so at the term's first use.
    """
    word_of, terms = Memo(letters), Memo(lambda word: [*terms_of(word)])
    for batch in batches:
        for rows in text_slices(batch, 0, COUNTED_BYTES):
            uses: dict[int, Counter] = {CLEAN: Counter(), TOXIC: Counter()}
            places, firsts, seen = set(), Counter(), set()
            for text, kind, key in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                tokens = text.split()
                uses[kind].update(tokens)
                if kind == TOXIC:
                    words = [w for w in map(word_of.__getitem__, tokens) if len(w) > 2]
                    pairs = dict.fromkeys(zip(words, ["", *words], strict=False))
                    places.update(pairs)
                    if key not in seen:  # the same text may come twice
                        firsts.update({term: before for word, before in reversed(pairs) for term in terms[word]}.items())
                        seen.add(key)
            for kind, found in uses.items():
                words = [*map(letters, found)]
                yield counted(kind, words, [None] * len(words), [*found.values()])
            found = {(term, before) for word, before in places for term in terms[word]}
            yield counted(PLACE, [term for term, _ in found], [crc32(before.encode()) for _, before in found], [firsts[x] for x in found])


def counted(kind: int, terms: list[str], places: list[int | None], n: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(n), pa.int32()), pa.array(terms, pa.string()), pa.array(places, pa.int64()), pa.array(n, pa.int64())],
        names=["kind", "term", "place", "n"])


def count_terms(texts: DataFrame, terms: list[str]) -> dict[str, int]:
    """How often the texts use each of some terms; ``""`` has the number of all their words."""
    shared = texts.sparkSession.sparkContext.broadcast((frozenset(terms), frozenset(t[: STEMS[0]].rstrip("*") for t in terms)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, heads = shared.value
        for batch in batches:
            uses: Counter = Counter()
            for rows in text_slices(batch, 0, COUNTED_BYTES):
                tokens: Counter = Counter()
                for body in rows.column(0).to_pylist():
                    tokens.update(body.split())
                uses[""] += tokens.total()
                for token, n in tokens.items():
                    word = letters(token)
                    if word[: STEMS[0]] in heads:
                        for term in wanted.intersection(terms_of(word)):
                            uses[term] += n
            yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], names=["term", "n"])

    return {r["term"]: r["n"] for r in texts.mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", least_places: int = 3, most_by_chance: int = 100,
) -> ToxicityModel:
    """Learn the lexicon from all labelled documents and all others.

    A term must follow at least ``least_places`` different words, and be in as
    many toxic texts, so that neither copies nor one text's repeats teach it. It
    must follow more where toxic texts have so many words that over
    ``most_by_chance`` would get as far by chance, without one use in a text
    labelled 0. A beginning of words must be shared by three or more words. Texts labelled 0 may hardly use a term, and texts without a
    label, or with both, must use it far less than chance would have it. Only
    the terms that labelled texts suggest, and harmless words that look like
    one of the lexicon, reach the driver.
    """
    marks = F.col(f"`{label}`").cast("int")
    known = (labels.where(marks.isNotNull()).groupBy(F.col(f"`{key}`").alias("_key")).agg(F.min(marks).alias("_label"), F.max(marks).alias("_most"))
             .where((F.col("_label") == F.col("_most")) & F.col("_label").isin(CLEAN, TOXIC)).drop("_most"))
    filled = share_code(documents).where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("body"))
    # Labels grow with the documents, so they meet by a shuffle and are not sent whole to every executor.
    rows = filled.join(known.hint("shuffle_hash"), "_key").select("body", "_label", F.xxhash64("_key")).mapInArrow(count_labelled, "kind int, term string, place bigint, n bigint")
    uses = materialize(rows.groupBy("kind", "term", "place").agg(F.sum("n").alias("n")), "term-uses")

    words = uses.where(F.col("kind").isin(CLEAN, TOXIC))
    total = {r["kind"]: (r["n"], r["different"]) for r in words.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("different")).collect()}
    (toxic_words, different), (clean_words, _) = total.get(TOXIC, (0, 0)), total.get(CLEAN, (0, 0))
    clean_ratio = clean_words / max(1, toxic_words)
    enough = least_places
    if different > most_by_chance and clean_ratio:
        enough = max(enough, ceil(log(different / most_by_chance) / log(1 + clean_ratio)))
    beginnings = [F.when(F.length("term") > n, F.concat(F.substring("term", 1, n), F.lit("*"))) for n in STEMS]
    terms = words.select("kind", "n", F.explode(F.array_compact(F.array("term", *beginnings))).alias("term"))

    def of(kind: int) -> Column:
        return F.when(F.col("kind") == kind, F.col("n"))

    candidates = materialize(
        terms.unionByName(uses.where(F.col("kind") == PLACE).select("kind", "n", "term")).groupBy("term")
        .agg(*[F.coalesce(F.sum(of(k)), F.lit(0)).alias(name) for k, name in ((CLEAN, "clean"), (TOXIC, "toxic"))],
             F.count(of(TOXIC)).alias("words"), F.count(of(PLACE)).alias("places"), F.sum(of(PLACE)).alias("texts"))
        .where((F.col("places") >= enough) & (F.col("texts") >= least_places) & ((F.col("words") >= 3) | ~F.col("term").endswith("*"))), "toxic-terms")
    suggested = {r["term"]: r for r in candidates.where(F.col("places") * F.lit(clean_ratio) >= 20 * F.col("clean")).collect()}
    everywhere = count_terms(filled.select("body"), list(suggested))
    other_ratio = (everywhere.get("", 0) - clean_words - toxic_words) / max(1, toxic_words)
    chosen = [t for t, r in suggested.items() if everywhere[t] - r["clean"] - r["toxic"] <= 0.35 * r["toxic"] * other_ratio + 1]
    model = ToxicityModel(sorted(t for t in chosen if not t.endswith("*")), sorted(t[:-1] for t in chosen if t.endswith("*")))

    def weigh(df: DataFrame, keep: str) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(model)
        return map_texts(df, [keep], "term", "weight double", lambda: lambda words: [list(map(shared.value.weight, words))])

    similar = weigh(candidates.where((F.col("clean") > 0) & ~F.col("term").endswith("*")).withColumn("word", F.col("term")), "word")
    model.harmless = frozenset(r["word"] for r in similar.where("weight > 0 and weight < 1").collect())
    weight = weigh(words.where(F.col("kind") == CLEAN), "n").agg(F.sum(F.col("n") * F.col("weight"))).first()[0]
    model.by_chance = (weight or 0.0) / max(1, clean_words)
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more toxic) to the columns ``keep``; null and empty texts score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(df, keep, text, "score double", lambda: lambda texts: [[shared.value.score(t) for t in texts]])
