"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from orderledger.llm.spelling import group_spellings, letter_runs


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str], letters: int = 7) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= 2}
    form, count = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(v, w))
        count[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], count[w], n.get(form[w])))
    return rows


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    words = []
    for base in ("aaaaaaab", "banananas", "kóniglich", "straßenbahn", "committee", "x" * 3000, "aaaabbbb"):
        forms = {base}
        for _ in range(3):
            for w in list(forms)[:12]:
                i, c = rng.randrange(len(w) + 1), rng.choice("abnté")
                forms |= {w[:i] + c + w[i:], w[:i] + w[i + 1 :], w[:i] + c + w[i + 1 :]}
        words += [w for k, w in enumerate(sorted(forms)) for _ in range(rng.choice((1, 2, 2, 3, 25, 300)))]
    df = spark.createDataFrame([(w, 1) for w in [*words, None, "", "short"]], "word string, rank int").repartition(3)
    got = [tuple(r) for r in group_spellings(df).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(words)
    assert any(r[1] and r[1] != r[2] for r in got)  # some chains have more than one step


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    rows = spark.createDataFrame([("One-ÉTÉ x2 Ünïted÷ab",), (None,)], "t string")
    assert [r[0] for r in rows.select(letter_runs(F.col("t"), 2)).collect()] == [["one", "ÉtÉ", "Ünïted÷ab"], None]
