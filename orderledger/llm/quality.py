"""Text quality by a generalised additive model with pairwise interactions.

Each feature, and each of a few pairs of features, has a table with one value
per bin. The tables are learned by boosting: round after round, every table in
turn gets a small tree fitted to the current errors. A text's score is the sum
of its bins' values, so scoring needs no tree and runs on whole batches.

The trees need only sums of the errors by bin. Tasks add those up over all
texts, with how much each bin's errors change when another bin's value does, so
that several rounds follow from one pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import map_texts
from orderledger.sources.storage import materialize

BINS = 32
COARSE = 8
CUTS = np.arange(1, BINS) / BINS
PART_ROWS = 1 << 18
EXACT = 1 << 20  # errors are multiples of 1 / EXACT, so that their sums do not depend on the order of the texts
FEATURES = (
    "log_words", "word_length", "distinct_words", "commonest_word", "repeats", "distinct_lines",
    "capitals", "digits", "punctuation", "symbols", "line_breaks", "beyond_ascii",
)
BYTE_CLASSES = np.stack([
    np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in (
        bytes(range(65, 91)), bytes(range(48, 58)), b".,;:!?'\"()-", b"#$%&*|<>{}[]=~^_\\/@+`", b"\n", bytes(range(128, 256)))
]).astype(float).T


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts give zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        if words := (text or "").split():
            data, lines, counts = text.encode("utf-8", "replace"), text.split("\n"), Counter(words)
            row[:6] = (
                np.log(len(words)), min(50.0, (len(text) - len(words)) / len(words)), len(counts) / len(words),
                max(counts.values()) / len(words), sum(map(eq, words, words[1:])) / len(words), len(set(lines)) / len(lines))
            row[6:] = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASSES / len(data)
    return out


def leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 1.0) -> np.ndarray:
    """The values by bin of a tree of ``depth`` over ordered bins, split where the gain is largest."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, left_mass = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        gain = left**2 / (left_mass + least) + (total - left) ** 2 / (mass - left_mass + least)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total**2 / (mass + least) + 1e-9:
            return np.concatenate([leaves(gradient[:cut], weight[:cut], depth - 1), leaves(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / (mass + least))


def quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one split on each of two features, as a table over coarse bins, and its gain."""
    def corners(x: np.ndarray) -> np.ndarray:
        first = x.cumsum(0).cumsum(1)
        a, b, c = first[:-1, :-1], first[:-1, -1:], first[-1:, :-1]
        return np.stack([a, b - a, c - a, first[-1, -1] - b - c + a])

    g, h = corners(gradient), corners(weight)
    gain = (g**2 / (h + 1)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value, table = g[:, i, j] / (h[:, i, j] + 1), np.empty(gradient.shape)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return table, float(gain[i, j] - gradient.sum() ** 2 / (weight.sum() + 1))


@dataclass
class AdditiveModel:
    """Bin edges and bin values by feature, and values by pair of coarse bins."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T, strict=True)], 1)

    def probability(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        for cells, table in zip(pair_cells(bins, self.pairs).T, self.pair_tables, strict=True):
            total += table.ravel()[cells]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return self.probability(self.bins(features))

    def errors(self, bins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By how much each label exceeds its probability, and how fast that falls as the text's sum grows."""
        p = self.probability(bins)
        return np.round((labels - p) * EXACT) / EXACT, np.round(p * (1 - p) * EXACT) / EXACT


def pair_cells(bins: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """The cell of each text in the table of each pair of features."""
    coarse = bins.astype(np.int64) * COARSE // BINS
    return np.stack([coarse[:, a] * COARSE + coarse[:, b] for a, b in pairs], 1) if pairs else np.zeros((len(bins), 0), np.int64)


def sums_by_bin(bins: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The gradient's sum in each bin of each column, then the weight's sum in each pair of bins, as one array."""
    columns, width = bins.astype(np.int64).T, bins.shape[1]
    first, second = np.zeros((width, size)), np.zeros((width, size, width, size))
    for a, x in enumerate(columns):
        first[a] = np.bincount(x, gradient, size)
        for b, y in enumerate(columns[: a + 1]):
            second[a, :, b] = np.bincount(x * size + y, weight, size * size).reshape(size, size)
            second[b, :, a] = second[a, :, b].T
    return np.concatenate([first.ravel(), second.ravel()])


def boost(tables: np.ndarray, rounds: int, rate: float, sums: Callable[[], np.ndarray], tree: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Add a tree to each table in turn, ``rounds`` times.

    ``sums`` gives the sums by bin for the tables as they are. It is asked again
    after one round, and then whenever their number has doubled, as later rounds change less.
    """
    width, size = tables.shape
    done = 0
    while done < rounds:
        found = sums()
        gradient, weight = found[: width * size].reshape(width, size), found[width * size :].reshape(width, size, width, size)
        following = min(rounds, max(1, 2 * done))
        for _ in range(following - done):
            for f in range(width):
                step = rate * tree(gradient[f], weight[f, :, f].diagonal())
                tables[f] += step
                gradient -= weight[:, :, f] @ step
        done = following


def learn(
    model: AdditiveModel, over_texts: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray],
    rounds: int = 150, rate: float = 0.1, most_pairs: int = 6,
) -> AdditiveModel:
    """Boost the feature tables in cycles, then the tables of the pairs that explain most of what is left.

    ``over_texts`` adds up what a function gives for the bins and labels of some texts at a time.
    """
    size = COARSE * COARSE
    boost(model.tables, rounds, rate, lambda: over_texts(lambda bins, labels: sums_by_bin(bins, BINS, *model.errors(bins, labels))),
          lambda g, h: leaves(g, h, 2))
    pairs = list(combinations(range(len(model.edges)), 2))
    left = over_texts(lambda bins, labels: np.stack([
        [np.bincount(cells, x, size) for x in model.errors(bins, labels)] for cells in pair_cells(bins, pairs).T]))
    gains = {pair: quadrants(*x.reshape(2, COARSE, COARSE))[1] for pair, x in zip(pairs, left, strict=True)}
    model.pairs = sorted(pairs, key=lambda pair: -gains[pair])[:most_pairs]
    model.pair_tables = np.zeros((len(model.pairs), COARSE, COARSE))
    boost(model.pair_tables.reshape(-1, size), rounds // 3, rate,
          lambda: over_texts(lambda bins, labels: sums_by_bin(pair_cells(bins, model.pairs), size, *model.errors(bins, labels))),
          lambda g, h: quadrants(g.reshape(COARSE, COARSE), h.reshape(COARSE, COARSE))[0].ravel())
    return model


def new_model(n: int, positive: float, edges: list[np.ndarray]) -> AdditiveModel:
    """A model that gives every text the mean of ``n`` labels."""
    mean = (positive + 0.5) / (n + 1)
    return AdditiveModel(float(np.log(mean / (1 - mean))), edges, np.zeros((len(edges), BINS)), [], np.zeros((0, COARSE, COARSE)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, most_pairs: int = 6) -> AdditiveModel:
    """Learn from features and labels that are at hand."""
    model = new_model(len(labels), labels.sum(), [np.unique(np.quantile(x, CUTS)) if len(x) else np.zeros(0) for x in features.T])
    bins = model.bins(features)
    return learn(model, lambda part: part(bins, labels), rounds, rate, most_pairs) if len(labels) else model


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Learn from all labelled documents; null labels are left out.

    Spark tasks compute the features and add up the errors; only sums by bin,
    whose number is fixed, reach the driver.
    """
    known = labels.where(F.col(f"`{label}`").isNotNull()).select(F.col(f"`{key}`").alias("_key"), F.col(f"`{label}`").cast("double").alias("_label"))
    described = map_texts(documents, [key], text, "_features array<double>", lambda: lambda texts: [list(text_features(texts))])
    # Features are much smaller than texts, so they are what meets the labels.
    rows = materialize(described.join(known, described[key] == known["_key"]).select("_label", "_features"), "text-features")
    # Edges are exact to four decimals, which bounds the number of different values to keep.
    cuts = [F.percentile(F.floor(F.col("_features")[i] * 10_000) / 10_000, [float(c) for c in CUTS]) for i in range(len(FEATURES))]
    n, positive, *edges = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0)), *cuts).first()
    model = new_model(n, positive, [np.unique(np.array(e or [], float)) for e in edges])
    if not n:
        return model

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = model.bins(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bins.tobytes()], pa.binary()), pa.array([batch.column(0).to_numpy().tobytes()], pa.binary())], names=["bins", "labels"])

    blocks = materialize(rows.coalesce(-(-n // PART_ROWS)).mapInArrow(to_bins, "bins binary, labels binary"), "text-bins").rdd

    def over_texts(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def with_row(total: np.ndarray | float, row) -> np.ndarray:
            return total + part(np.frombuffer(row.bins, np.uint8).reshape(-1, len(FEATURES)), np.frombuffer(row.labels))

        return blocks.treeAggregate(0.0, with_row, add)

    return learn(model, over_texts)


def score_quality(df: DataFrame, model: AdditiveModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text's label is 1, to the columns ``keep``.

    Null, empty and blank texts have zero for every feature and get the score
    that follows from that; every row gets one.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(df, keep, text, "score double", lambda: lambda texts: [shared.value.score(text_features(texts))])
