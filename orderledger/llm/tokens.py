"""Token ids of whole texts by a ``tokenizers`` file.

Byte-level merge vocabularies, whose merges are listed in the order of their
ids, are run by ``tiktoken``, which gives the same ids several times faster.
Other files are run by the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

# How byte-level vocabularies cut a text into words before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The settings under which ``tiktoken`` computes the same ids as the file asks for.
PLAIN_CUTS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
PLAIN_MODEL = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "byte_fallback": False}
PLAIN_MARK = {"single_word": False, "lstrip": False, "rstrip": False, "normalized": False}


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


def holds(part: dict | None, wanted: dict) -> bool:
    return all((part or {}).get(k) == v for k, v in wanted.items())


class TextEncoder:
    """Ids of texts by a ``tokenizers`` file, with no special tokens but those that a text itself holds."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        vocabulary, marks, letters = rules["model"]["vocab"], rules.get("added_tokens") or [], byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in rules["model"].get("merges", [])]
        self.marks = {t["content"]: t["id"] for t in marks}
        names = {k: i for k, i in vocabulary.items() if k not in self.marks}
        self.plain = self.library = None
        if (holds(rules.get("pre_tokenizer"), PLAIN_CUTS) and holds(rules["model"], PLAIN_MODEL) and not rules.get("normalizer")
                and all(holds(t, PLAIN_MARK) for t in marks) and [vocabulary.get(a + b) for a, b in merges] == list(range(256, len(names)))):
            from tiktoken import Encoding

            self.token_bytes = {i: bytes(letters[c] for c in name) for name, i in names.items()}
            self.plain = Encoding(path, pat_str=WORDS, mergeable_ranks={b: i for i, b in self.token_bytes.items()}, special_tokens=self.marks)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if self.plain:
            return self.plain.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file in a worker process, shared by its tasks."""
    return TextEncoder(path)
