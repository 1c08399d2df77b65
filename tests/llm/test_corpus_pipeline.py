"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in ("ba", "ko", "ri", "mu") for b in ("n", "s", "do", "vi", "ra")], k=words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")


def test_documents_without_an_id_stay(spark):
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(2)), (None, prose(3)), (None, prose(4))]
    docs = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    expected = sorted([prose(1), prose(2), prose(3), prose(4)])
    assert sorted(r.text for r in docs.collect()) == expected
    assert sorted(r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()) == expected


def test_only_characters_that_a_cut_splits_go(spark):
    # Made-up damaged text: the replacement characters are the documents' own. The passages share the last byte
    # of "é" and "©" and the first of "é" and "è", so the repeat begins and ends inside a character.
    passage = prose(5, 30)
    rows = [(1, f"é{passage}é"), (2, f"own \ufffd mark ©{passage}è and \ufffd"), (3, f"©{passage}è")]
    got = corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in got} == {1: (rows[0][1], len(rows[0][1])), 2: ("own \ufffd mark  and \ufffd", 17)}


def test_texts_with_a_rare_toxic_term_go(spark, tmp_path):
    # The terms are invented. Each is in three of 40,000 labelled texts.
    terms = ["grobnik", "snarlok", "zwibel", "plumfart", "drekkon", "vorgash", "quilmop", "trunzig"]
    toxic = {5000 * i + k: f"{before} {term} my {term}" for i, term in enumerate(terms) for k, before in enumerate(["stupid", "you", "dumb"])}
    rows = [(i, toxic.get(i, "a plain and kind text")) for i in range(40_000)]
    spark.createDataFrame([(i, int(i in toxic)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, documents(spark, rows), str(tmp_path))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(40_000)) - set(toxic)
