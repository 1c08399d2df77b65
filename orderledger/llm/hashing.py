"""Vectorised hashing of texts inside a task.

A batch of texts is one long byte array. Its prefix hashes modulo 2**64 give
the hash of any byte range with one subtraction and one multiplication, so
words, word shingles and fixed-length byte windows of a whole batch are hashed
with a few array operations and no loop over characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SHINGLE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
KEPT_POWERS = 1 << 19
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def power_table(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; tables of common sizes are kept for the next batch."""
    size = 1 << max(10, (n - 1).bit_length())
    return (power_table if size <= KEPT_POWERS else power_table.__wrapped__)(base, size)[:n]


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=starts[1:])
    return np.frombuffer(b"".join(parts), np.uint8), starts


class RangeHashes:
    """Hashes of byte ranges of one array, by start positions and a common width."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(INVERSE, len(self.sums))

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        return mix((self.sums[starts + width] - self.sums[starts]) * self.back[starts])

    def every(self, width: int) -> np.ndarray:
        """The hash at each start position where ``width`` bytes follow."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n]) if n else np.zeros(0, np.uint64)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` bytes, by start position; empty if the data is shorter."""
    return RangeHashes(data).every(width)


def shingle_sets(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as hashes.

    Words are runs of non-whitespace bytes with A-Z lower-cased. A text with
    fewer words than a shingle has gives its whole sequence as one shingle, a
    text without words none. Returns the sorted hashes of all texts, one text
    after the other, and where each text's part starts.
    """
    data, starts = joined(texts)
    n = len(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = LOWER[data]
    inside = ~WHITESPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = starts[:-1][starts[:-1] < len(data)]
    opens[first] = inside[first]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = starts[1:][starts[1:] > 0] - 1
    closes[last] = inside[last]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    ranges = RangeHashes(data)
    word = mix((ranges.sums[end] - ranges.sums[begin]) * ranges.back[begin] + (end - begin).astype(np.uint64))
    bounds = np.searchsorted(begin, starts)
    count = np.diff(bounds)
    total = np.zeros(len(word), np.uint64)
    for k in range(words):
        total[: len(word) - k] = total[: len(word) - k] * SHINGLE_BASE + word[k:]
    document = np.repeat(np.arange(n), count)
    rest = np.repeat(bounds[1:], count) - np.arange(len(word))  # words from here to the end of the text
    keep = rest >= words
    for i in np.flatnonzero((count > 0) & (count < words)):
        value = np.uint64(0)
        for w in word[bounds[i] : bounds[i + 1]]:
            value = np.uint64((int(value) * int(SHINGLE_BASE) + int(w) + 1) & 0xFFFFFFFFFFFFFFFF)
        total[bounds[i]] = value
        keep[bounds[i]] = True
    hashes, document = mix(total[keep]), document[keep]
    edges = np.searchsorted(document, np.arange(n + 1))
    for i in range(n):
        hashes[edges[i] : edges[i + 1]].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[fresh], np.searchsorted(document[fresh], np.arange(n + 1))
