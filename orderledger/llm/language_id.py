"""Language identification by known words, with a back-off to character n-grams.

A word seen in training scores each language by the logarithm of its frequency
there. A word not seen is read as character n-grams: at each position the
longest known n-gram counts, then shorter ones, down to single letters. A
text's language is the one with the highest sum over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import map_texts, share_code

LONGEST_GRAM = 5
UNDETERMINED = "und"


def letters(token: str) -> str:
    """The letters of a token in lower case; digits, signs and number forms such as ``½`` go."""
    word = token.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def grams_at(word: str, i: int) -> Iterator[str]:
    """The n-grams of a marked word that begin at ``i``, longest first."""
    for n in range(min(LONGEST_GRAM, len(word) - i), 0, -1):
        yield word[i : i + n]


@dataclass
class LanguageModel:
    """Log frequencies by language: ``words`` and ``grams`` give the row of ``weights`` for each known term.

    Row 0 is for unknown terms and holds zeros.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray
    most_remembered: int = 400_000
    places: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}, "scores": None}

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row for each word: its scores by language, then 1 if it has letters."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        out[:, -1] = [bool(w) for w in words]
        rows = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        out[:, :-1] = self.weights[rows]
        unseen = [i for i, row in enumerate(rows.tolist()) if not row and words[i]]
        if unseen:
            # All in one string: no n-gram crosses the two spaces between words.
            marked, gram = "".join([f" {words[i]} " for i in unseen]), self.grams.get
            found = np.fromiter(
                (gram(marked[i : i + 5]) or gram(marked[i : i + 4]) or gram(marked[i : i + 3]) or gram(marked[i : i + 2]) or gram(marked[i], 0)
                 for i in range(len(marked))), np.int64, len(marked))
            begins = np.cumsum([0] + [len(words[i]) + 2 for i in unseen[:-1]])
            n = np.add.reduceat(found > 0, begins, dtype=np.int64)[:, None]
            out[unseen, :-1] = np.add.reduceat(self.weights[found], begins) / np.maximum(n, 1) * np.minimum(n, 3)
        return out

    def remember(self, tokens: set[str]) -> None:
        """Score the tokens not met before, all at once; older ones go when there are too many."""
        new = [t for t in tokens if t not in self.places]
        if self.scores is None or len(self.places) + len(new) > self.most_remembered:
            new, self.places = list(tokens), {}
            self.scores = np.zeros((max(self.most_remembered, len(new)), len(self.languages) + 1), np.float32)
        begin = len(self.places)
        self.scores[begin : begin + len(new)] = self.score_words([letters(t) for t in new])
        self.places.update(zip(new, range(begin, begin + len(new)), strict=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        split = [(text or "").split() for text in texts]
        self.remember(set().union(*split))
        names, scores = [], []
        for tokens in split:
            rows = np.fromiter(map(self.places.__getitem__, tokens), np.int64, len(tokens))
            total = self.scores[rows].sum(0, dtype=np.float64)
            if not total[-1] or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            shares = np.exp(total[:-1] - total[:-1].max())
            names.append(self.languages[int(shares.argmax())])
            scores.append(float(shares.max() / shares.sum()))
        return names, scores


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams by language, added up within each batch."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words.setdefault(lang, Counter()).update(filter(None, map(letters, text.split())))
        for lang, found in words.items():
            grams: Counter = Counter()
            for word, n in found.items():
                marked = f" {word} "
                for i in range(len(marked)):
                    for g in grams_at(marked, i):
                        grams[g] += n
            for kind, terms in ((True, found), (False, grams)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([kind] * len(terms)), pa.array(list(terms)),
                     pa.array(list(terms.values()), pa.int64())], names=["lang", "is_word", "term", "n"])


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    most_documents: int = 8_000, most_terms: int = 200_000, least_count: int = 3, least_documents: int = 2_000,
) -> LanguageModel:
    """Learn from labelled texts; rows without a text or a language are left out.

    About ``most_documents`` rows are read, and more of a language that would
    have fewer than ``least_documents`` among them: as many, or all it has. The
    ``most_terms`` words and n-grams kept are those that make up most of their
    languages' texts, so a rare language has its terms like a common one. With
    no labelled row the model knows no language and predicts ``und``.
    """
    usable = share_code(labelled).select(
        F.xxhash64(F.col(f"`{key}`")).alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()
    total, shares = sum(r["n"] for r in sizes), []
    for r in sizes:
        share = min(1.0, max(most_documents / total, least_documents / r["n"]))
        shares.append((r["lang"], share, 10**14 // max(1, int(r["chars"] * share))))
    known = F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, share double, weight bigint"))
    sample = usable.join(known, "lang").where(F.pmod("key", F.lit(1_000_003)) < F.col("share") * 1_000_003).select("text", "lang")
    counts = sample.mapInArrow(count_terms, "lang string, is_word boolean, term string, n bigint")
    by_lang = counts.groupBy("is_word", "term", "lang").agg(F.sum("n").alias("n")).join(known, "lang")
    terms = by_lang.groupBy("is_word", "term").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.col("weight")).alias("part"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    rows = terms.where(F.col("total") >= least_count).orderBy(F.desc("part"), "term", "is_word").limit(most_terms).collect()
    languages = sorted({name for row in rows for name in row["by_lang"]})
    weights, tables = [np.zeros((1, len(languages)), np.float32)], {True: {}, False: {}}
    for is_word, table in tables.items():
        chosen = [r for r in rows if r["is_word"] == is_word]
        if chosen:
            n = np.array([[r["by_lang"].get(name, 0) for name in languages] for r in chosen], float) + 0.3
            table.update(zip([r["term"] for r in chosen], range(sum(map(len, weights)), len(rows) + 1), strict=False))
            weights.append(np.log(n / n.sum(0)).astype(np.float32))
    return LanguageModel(languages, tables[True], tables[False], np.concatenate(weights))


def identify_language(df: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``keep``, from the text alone.

    Null texts and texts without letters give ``und`` with score 0. Ties go to
    the language first in the alphabet.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(df, keep, text, "lang_pred string, score double", lambda: shared.value.predict)
