"""Spelling variants: words one letter apart, each led back to its most frequent spelling.

A word is marked with a terminator and rotated, as in a permuterm index. The
rotation that starts just after a letter holds the rest of the word, and that
letter comes last, so words that differ only in this letter have rotations
with a common beginning. A word without the letter is that beginning itself.
Spark sorts the rotations; each run of equal beginnings is a group of
neighbours, which holds at most one word for each letter of the alphabet.

Rotations travel as 128-bit hashes, and words as their rank by frequency, so a
rotation takes the same room for a very long word as for a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger.llm.hashing import RangeHashes
from orderledger.llm.texts import chunks, share_code
from orderledger.operators.positions import with_global_position
from orderledger.sources.storage import materialize

END = "\0"
ROTATIONS = "high long, low long, rank long, skips boolean, opens boolean"


def letter_runs(text: Column, least: int = 1) -> Column:
    """The runs of Latin letters of a text that have ``least`` letters or more, with only A-Z lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(
        F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of ``rank, word``: its whole rotations, and those that skip the letter before their start.

    ``opens`` is false where the skipped letter follows an equal one: the word
    without either letter is the same, and is met at the first of them.
    """
    for batch in batches:
        ranks, words = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for begin, end in chunks(words):
            doubled = "".join(w + END + w for w in words[begin:end]).encode("utf-32-le", "surrogatepass")
            letters, data = np.frombuffer(doubled, "<u4"), np.frombuffer(doubled, np.uint8)
            sizes = np.array([len(w) for w in words[begin:end]], np.int64)
            first = np.r_[0, np.cumsum(2 * sizes + 1)][:-1]

            def places(n: np.ndarray, first: np.ndarray = first) -> tuple[np.ndarray, np.ndarray]:
                word = np.repeat(np.arange(len(n)), n)
                return word, first[word] + np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)

            (whole, at), (skipping, letter) = places(sizes + 1), places(sizes)
            starts, widths = np.r_[at, letter + 1] * 4, np.r_[sizes[whole] + 1, sizes[skipping]] * 4
            opens = (letter == first[skipping]) | (letters[letter] != letters[letter - 1])
            keys = [RangeHashes(x).at(starts, widths).view(np.int64) for x in (data, data ^ 255)]
            flags = [np.r_[np.zeros(len(whole), bool), x] for x in (np.ones(len(skipping), bool), opens)]
            rank = np.r_[ranks[begin:end][whole], ranks[begin:end][skipping]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, rank, *flags)], names=["high", "low", "rank", "skips", "opens"])


def neighbours(ranked: DataFrame) -> DataFrame:
    """``rank``, ``n_near`` and ``best`` (the lowest rank among its neighbours) of each word that has any."""
    group = Window.partitionBy("high", "low").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skips, opens = (F.sum(F.col(c).cast("long")).over(group) for c in ("skips", "opens"))
    size, first, second = F.count("*").over(group), F.first("rank").over(group), F.nth_value("rank", 2).over(group)
    scanned = share_code(ranked).select("rank", "word").mapInArrow(rotations, ROTATIONS).select(
        "rank", "skips", "opens", skips.alias("n_skips"), opens.alias("n_opens"), size.alias("size"), first.alias("first"), second.alias("second"))
    # Whole rotations of different words never agree, so a group has one at most.
    near = F.when(F.col("skips"), F.col("n_skips") - 1 + F.when(F.col("opens"), F.col("size") - F.col("n_skips")).otherwise(0)).otherwise(F.col("n_opens"))
    best = F.when(F.col("rank") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return scanned.where("size > 1").groupBy("rank").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``rank`` and ``root``, the end of its chain of forms, for each ``rank`` with a ``form``; steps double each round."""
    chain = materialize(forms.select("rank", F.col("form").alias("root")), "forms")
    while True:
        ahead = chain.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        if chain.join(ahead, "root", "left_semi").isEmpty():
            return chain
        chain = materialize(chain.join(ahead, "root", "left").select("rank", F.coalesce("further", "root").alias("root")), "forms")


def group_spellings(words: DataFrame, word: str = "word", letters: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Count the words of ``words``, one row for each occurrence, and find the usual spelling of each.

    Keeps words of at least ``letters`` characters that occur ``least`` times.
    Two are neighbours if one inserted, deleted or replaced character makes
    them equal. A word's ``form`` is its most frequent neighbour (the first in
    code-point order among equals) if that is at least ``factor`` times as
    frequent, else null; ``root`` is where its forms lead in the end, the word
    itself if it has none. Returns ``word, form, root, n, n_near, form_n``.
    Null words are left out; other columns are not read.
    """
    counted = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    ranked = with_global_position(counted, [F.desc("n"), F.col("word")], "rank")
    near = materialize(neighbours(ranked), "neighbours")
    better = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = near.join(better, "best").join(ranked.select("rank", "n"), "rank").where(F.col("form_n") >= factor * F.col("n"))
    roots = last_forms(forms.select("rank", F.col("best").alias("form"))).join(
        ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root").select("rank", "root_word")
    return (ranked.join(near.select("rank", "n_near"), "rank", "left").join(forms.select("rank", "form", "form_n"), "rank", "left").join(roots, "rank", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
