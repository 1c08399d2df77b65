"""The corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from time import process_time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderledger.llm import language_id, packing, passages, pieces, quality, shingles, token_file, toxicity, vectors
from orderledger.llm.components import connected_components
from orderledger.llm.tokens import text_encoder

WORDS = [a + b for a in ("ba", "ko", "ri", "mu", "te", "la") for b in ("n", "s", "do", "vi", "ra")]


def texts(seed: int = 3) -> list[str | None]:
    """Made-up prose with exact copies, near copies, shared passages, blanks and odd characters."""
    rng = random.Random(seed)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(WORDS, k=25))
    near = [p.split() for p in prose[:12]]
    for words in near:
        words[len(words) // 2] = "changed"
    quoted = [f"{p} {passage} {q}" for p, q in zip(prose[12:20], prose[20:28], strict=True)]
    odd = [None, "", " ", "one", "Ünï códe ☃ text", "a\n\n b  c\t", passage * 30]
    return prose + [" ".join(w) for w in near] + quoted + prose[:5] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset([tuple(words)] if 0 < len(words) < 5 else (tuple(words[i : i + 5]) for i in range(len(words) - 4)))


def components(ids, pairs) -> dict[int, int]:
    low = {i: i for i in ids}
    while True:
        moved = False
        for a, b in pairs:
            least = min(low[a], low[b])
            moved |= low[a] != least or low[b] != least
            low[a] = low[b] = least
        if not moved:
            return low


def test_similar_texts_equal_all_pairs(docs):
    sets = {i: shingle_set(t) for i, t in enumerate(texts())}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = components(sets, pairs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.join_similar_texts(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_copies_around_the_threshold_equal_all_pairs(spark):
    """Edited copies of one text, many of them just too different from it and from each other."""
    rng, base = random.Random(5), [f"w{i}" for i in range(90)]
    bodies = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(90), rng.choice((0, 1, 2, 3, 4))):
            words[at] = f"new{i % 40}"
        bodies.append(" ".join(words))
    sets = {i: shingle_set(t) for i, t in enumerate(bodies)}
    links = [(i, j) for i in sets for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = components(sets, links)
    assert 1 < len(set(expected.values())) < 150
    got = shingles.join_similar_texts(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == expected


def test_repeated_bytes_equal_a_scan(docs):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        expected[i] = (len(gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in passages.remove_repeats(docs).collect()}
    assert got == expected


def test_entries_of_a_batch_take_little_memory():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    tracemalloc.start()
    found = sum(sum(rows["n"].to_pylist()) for rows in passages.parse(50, 64)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 300_000
    assert peak < 6 * batch.nbytes


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(60, 8))
    points[20:40] = points[:20] + rng.normal(size=(20, 8)) * 0.15
    points[40:45] = points[0]
    rows = [(i, [float(x) for x in p], i % 2 if i < 58 else None) for i, p in enumerate(points)]
    rows += [(60, None, 0), (61, [0.0] * 8, 0), (62, [float("nan")] * 8, 0), (63, [None] * 8, 1), (64, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    pairs = [(a, b) for a, b in itertools.combinations(range(58), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    low = components(range(65), pairs)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    assert got == {i: (sum(i in p for p in pairs), low[i], low[i] == i) for i in range(65)}
    whole = np.floor(points * 256).astype(int)
    best = {q: sorted(((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q))[:5] for q in (0, 50)}
    found = vectors.search_top_k(df, F.col("vec_id") % 50 == 0).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {
        (q, k, i, -s) for q, rows in best.items() for k, (s, i) in enumerate(rows, 1)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(90, 80), (80, 80), (None, 3)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {i: 5 for i in range(6, 61)} | {90: 80}


def test_token_file_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    # Made-up texts that hold the tokenizer's own end mark.
    marked = [f"one{a}<|endoftext|>{b}two" for a in ("", " ", "  ", "\n ") for b in ("", " ", "  ", "<|endoftext|>")] + ["<|endoftext|>", "<|endoftext |>"]
    bodies = texts() + marked
    df = docs.unionByName(spark.createDataFrame([(i, t, "x") for i, t in enumerate(marked, len(texts()))], docs.schema))
    rows = {r.doc_id: r for r in token_file.read_token_file(token_file.write_token_file(df, path)).collect()}
    counted = {r.doc_id: r.n_tokens for r in packing.count_tokens(df, path, ["doc_id"]).collect()}
    for i, text in enumerate(bodies):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i].start, np.frombuffer(rows[i].ids, "<u4").tolist(), counted[i]) == (start, ids, len(ids))
        start += len(ids)


def test_damaged_blocks_are_noticed():
    ids = np.random.default_rng(1).integers(0, 65_536, 20_000).astype("<u4")
    segment = token_file.write_segment(ids)
    assert (token_file.read_segment(segment) == ids).all()
    assert len(token_file.read_segment(token_file.write_segment(ids[:0]))) == 0
    damaged = bytearray(segment)
    damaged[-2000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_file.read_segment(bytes(damaged))


def test_segments_of_any_length():
    rng = np.random.default_rng(2)
    for n in (1, 31, 32, 33, 8191, 8192, 8193, 66 * 8192 + 5):
        for ids in (rng.zipf(1.3, n) % 65_536, rng.integers(0, 65_536, n), np.full(n, 65_535), np.arange(n) % 7):
            segment = token_file.write_segment(ids.astype("<u4"))
            assert (token_file.read_segment(segment) == ids).all()
            assert len(segment) < 2.3 * n + 300


def test_coding_ids_takes_little_time_beside_making_them():
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 123, k))) for k in rng.integers(2, 9, 5_000)]
    text = " ".join(words[i % 5_000] for i in rng.zipf(1.2, 700_000))
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    begin = process_time()
    ids = np.frombuffer(encoder.encode(text), "<u4")
    made = process_time()
    assert (token_file.read_segment(token_file.write_segment(ids)) == ids).all()
    assert process_time() - made < 6 * (made - begin)


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    for text in [t for t in texts() if t] + ["unbrokenstretch" * 40, "   ", "日本語のテキスト"]:
        assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, path, ["doc_id"]), path, ["doc_id"])
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts())}


def test_neighbouring_pieces_equal_merging_their_characters():
    model, rng = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), random.Random(4)

    def merged(text):
        parts = list(text)
        while best := max(((model.scores[a + b], -i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in model.scores), default=None):
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
        return parts

    names = sorted(model.ids)
    pairs = [tuple(rng.sample(names, 2)) for _ in range(3000)]
    pairs += [(n[:i], n[i:]) for n in rng.sample(names, 500) for i in range(1, len(n)) if n[:i] in model.ids and n[i:] in model.ids]
    pairs += [(c * i, c * j) for c in "ao=-." for i in range(1, 9) for j in range(1, 9) if c * i in model.ids and c * j in model.ids]
    assert {p for p in pairs if model.stay_apart(p) != (merged("".join(p)) == list(p))} == set()


def test_bucket_boundaries_are_the_best():
    rng = random.Random(2)
    for _ in range(100):
        counts = {rng.randint(0, 30): rng.randint(1, 9) for _ in range(rng.randint(1, 8))}
        lengths, most = sorted(counts), rng.randint(1, 4)

        def padding(bounds, counts=counts):
            return sum(n * (min(b for b in bounds if b >= size) - size) for size, n in counts.items())

        best = min(padding((*c, lengths[-1])) for k in range(min(most, len(lengths))) for c in itertools.combinations(lengths[:-1], k))
        assert padding(packing.best_boundaries(counts, most)) == best


def test_batches_keep_to_the_budget(spark):
    sizes = spark.range(300).selectExpr("id as doc_id", "if(id = 7, null, id % 40 * 3) as n_tokens")
    rows = packing.pack(sizes, buckets=4, budget=500).collect()
    assert len(rows) == 300 and len({(r.bucket, r.batch, r.slot) for r in rows}) == 300
    used = {}
    for r in rows:
        used[r.bucket, r.batch] = used.get((r.bucket, r.batch), 0) + r.padded_length
        assert r.n_tokens <= r.padded_length
    assert max(used.values()) <= 500


def test_language_of_unseen_words(spark):
    rows = [(i, "the thing and this other thought" if i % 2 else "der nicht und schön ihre sicher", "en" if i % 2 else "de") for i in range(20)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, scores = model.predict(["this and that", "sicherlich schöner", None, "12 ...", "", "½ ²"])
    assert names == ["en", "de", "und", "und", "und", "und"] and all(0 <= s <= 1 for s in scores)
    model.most_remembered, model.scores = 3, None  # the same when hardly any word is remembered
    assert model.predict(["this and that", "sicherlich schöner", "this"])[0] == ["en", "de", "en"]
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.fit_language_model(nothing).predict(["text"]) == (["und"], [0.0])


def test_rare_language_of_a_large_table(spark):
    common = ["the thing and this other thought", "der nicht und schön ihre sicher"]
    rows = [(i, common[i % 2], ("en", "de")[i % 2]) for i in range(4000)] + [(i, "tämä talo ja kylmä metsä", "fi") for i in range(4000, 4005)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(df, most_documents=200, most_terms=150)
    assert model.predict(["kylmä talo", "this thing", "nicht sicher"])[0] == ["fi", "en", "de"]


def test_quality_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert np.isfinite(quality.fit_additive_model(x[:0], y[:0]).score(quality.text_features([None, "", "a b"])[:, :3])).all()


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts: few are shouted, and only those are labelled 0.
    rows = [(i, "KEEP OUT" if i % 1500 == 7 else f"a plain text of {i % 9} words" + " more" * (i % 9), int(i % 1500 != 7)) for i in range(30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    expected = quality.fit_additive_model(quality.text_features([t for _, t, _ in rows]), np.array([float(q) for *_, q in rows]))
    assert model.base == expected.base == pytest.approx(np.log(29_980.5 / 20.5))
    features = quality.text_features([rows[7][1], *(t for _, t, _ in rows[8:17])])
    assert model.score(features) == pytest.approx(expected.score(features), abs=0.01)
    assert (model.score(features) > 0.5).tolist() == [False] + [True] * 9


def test_toxic_terms_misspelled_and_quoted():
    # The terms are invented.
    model = toxicity.ToxicityModel(["grobnik", "snarlok"], ["zwib"])
    assert toxicity.within_one_edit("grobnk", model.trie) == "grobnik" and toxicity.within_one_edit("grobknik", model.trie) == "grobnik"
    assert toxicity.within_one_edit("gorbnik", model.trie) == "grobnik" and toxicity.within_one_edit("gornbik", model.trie) is None
    for word in itertools.product("ab", repeat=4):
        assert (toxicity.within_one_edit("".join(word), toxicity.trie_of(["abba"])) is not None) == (
            sum(x != y for x, y in zip(word, "abba", strict=True)) <= 1 or "".join(word) in {"baba", "abab", "bbaa", "aabb"} and
            any("".join([*word[:i], word[i + 1], word[i], *word[i + 2 :]]) == "abba" for i in range(3)))
    abuse, quote = model.score("you grobnik you snarlok"), model.score('he said "you grobnik you snarlok" to them')
    assert abuse >= 0.7 > quote > 0 and model.score("zwibbel and zwibor") >= 0.7
    assert model.score(None) == model.score("") == model.score("a plain text") == 0


def test_rare_toxic_terms_of_a_large_table(spark):
    # The terms are invented. Each is in three of 40,000 labelled texts, after three different words.
    terms = ["grobnik", "snarlok", "zwibel", "plumfart", "drekkon", "vorgash", "quilmop", "trunzig"]
    rare = F.element_at(F.array(*map(F.lit, terms)), (F.col("id") / 5000).cast("int") + 1)
    place = F.element_at(F.array(*map(F.lit, ["stupid", "you", "dumb"])), (F.col("id") % 5000).cast("int") + 1)
    toxic = F.col("id") % 5000 < 3
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(toxic, F.concat_ws(" ", place, rare)).otherwise("a plain and kind text").alias("text"), toxic.cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.words == sorted(terms)


@pytest.mark.parametrize("term", ["snarl", "zwibel", "grobnik", "plumfart"])
def test_every_single_edit_of_a_term_weighs(term):
    # The terms are invented.
    model, cuts = toxicity.ToxicityModel([term], []), [(term[:i], term[i:]) for i in range(len(term) + 1)]
    forms = {a + b[1:] for a, b in cuts} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    forms |= {a + x + b[k:] for a, b in cuts for x in "aeqz" for k in (0, 1)}
    assert {f for f in forms - {term} if model.weight(f) != toxicity.NEAR_SHARE} == set() and model.weight(term) == 1


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert shingles.join_similar_texts(empty).count() == passages.remove_repeats(empty).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(none).count() == vectors.search_top_k(none, F.lit(True)).count() == 0
    assert packing.pack(empty.select("doc_id", F.lit(1).cast("long").alias("n_tokens"))).count() == 0


def test_kept_bytes_digest_of_null(docs):
    row = passages.remove_repeats(docs).where("text is null").first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256(b"").hexdigest() and row.score == "x"
