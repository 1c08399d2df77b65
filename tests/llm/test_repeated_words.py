"""Removal of repeated word sequences against a scan of all of them, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from orderledger.llm import repeated_words
from orderledger.llm.repeated_words import remove_repeated_words


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)

    def word() -> str:
        return "w" + str(rng.randrange(3000)) + rng.choice(("", "é", "A"))

    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 200)]
    texts = []
    for i in range(120):
        body = [word() for _ in range(rng.randrange(90))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(body) + 1)
            body[at:at] = p if i % 5 else [*p[:20], "changed", *p[20:]]
        texts.append(rng.choice((" ", "  ", "\n", "\t ")).join(body))
    return [*texts, *texts[:9], None, "", " \n", "a " * 34, "b " * 35, "c " * 36, "d e " * 400, " ".join("x" * 80)]


def expected(texts: list[str | None], match: int) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + match]) for w in words for i in range(len(w) - match + 1))
    rows = []
    for w in words:
        gone = {i + k for i in range(len(w) - match + 1) if windows[tuple(w[i : i + match])] > 1 for k in range(match)}
        rows.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return rows


@pytest.mark.parametrize("group_bytes", [repeated_words.GROUP_BYTES, 60])
def test_equals_a_scan(spark, monkeypatch, group_bytes):
    """With groups of a few words, nearly all suffixes need longer prefixes or their whole run."""
    monkeypatch.setattr(repeated_words, "GROUP_BYTES", group_bytes)
    texts = made_up_texts()
    df = spark.createDataFrame([(None if i == 3 else i // 2, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, part int, kept string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.kept, r.n_words, r.n_removed) for r in remove_repeated_words(df).collect())
    assert got == sorted((-1 if i == 3 else i // 2, *row) for i, row in enumerate(expected(texts, 35)))


def test_no_rows(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []
