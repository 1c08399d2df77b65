"""Token alignment against whole texts tokenized by the libraries themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderledger.llm.alignment import compare_tokenizers
from orderledger.llm.tokens import byte_letters

LEFT, RIGHT = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts with odd blanks, marks and characters.
TEXTS = [
    "The quick brown fox doesn't jump.", "The quick brown fox doesn't jump.", " two  spaces   here ", "tabs\tand\nlines \n end", "x", " ", "\n",
    "Straßenbahnhaltestelle überall 12345 67", "東京 都 ☃ café naïve", "a<|endoftext|> b <s> c </s> <0x41>", "mark ▁ inside", "", None, "nul\x00 and \x85 x  y",
    "word " * 400, "pneumonoultramicroscopic" * 500, "The fox, the fox; the   fox!", "é combining \U0001f600 \U0001f600", "　wide   blanks"]


def plain(texts: list[str | None]) -> dict[int, tuple]:
    left, right, letters = Tokenizer.from_file(LEFT), SentencePieceProcessor(model_file=RIGHT), byte_letters()
    left.encode_special_tokens = True
    links, groups = {}, {}
    for i, text in enumerate(texts):
        a, b, whole = left.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or ""), (" " + (text or "")).encode()
        parts_a = [bytes(letters[c] for c in left.id_to_token(x)) for x in a]
        parts_b = [bytes([int(right.id_to_piece(x)[3:5], 16)]) if right.is_byte(x) else right.id_to_piece(x).replace("▁", " ").encode() for x in b]
        links[i], groups[i] = [], []
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            groups[i] = None
            continue
        owner_a, owner_b = ([k for k, p in enumerate(parts) for _ in p] for parts in (parts_a, parts_b))
        links[i] = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b, strict=True)))]
        group = (set(), set())
        for at, (x, y) in enumerate(zip(owner_a, owner_b, strict=True)):
            group[0].add(x), group[1].add(y)
            if at + 1 == len(whole) or (owner_a[at + 1] != x and owner_b[at + 1] != y):
                groups[i].append("|".join(",".join(str(ids[k]) for k in sorted(side)) for ids, side in zip((a, b), group, strict=True)))
                group = (set(), set())
        links[i] = links[i], len(a), len(b)
    counts = Counter(pair for found in links.values() if found for pair in set(found[0]))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = {}
    for i in links:
        if groups[i] is None:
            out[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        found, n_a, n_b = links[i]
        best = sum(counts[p] == most[p[0]] for p in found)
        out[i] = (n_a, n_b, len(groups[i]), len(found), best, sum(counts[p] for p in found), hashlib.sha256(";".join(groups[i]).encode()).hexdigest())
    return out


def test_equals_whole_texts(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = {r[0]: tuple(r[1:]) for r in compare_tokenizers(df, LEFT, RIGHT).collect()}
    assert got == plain(TEXTS)


def test_no_rows(spark):
    assert compare_tokenizers(spark.createDataFrame([], "doc_id long, text string"), LEFT, RIGHT).collect() == []
