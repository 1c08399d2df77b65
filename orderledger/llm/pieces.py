"""SentencePiece encoding and decoding with a bounded window.

For a vocabulary of merges exactly one way to cut a text satisfies every pair
of neighbours, and it is built from the best cuts of its beginnings. So the
encoder keeps, for each position, the one piece that can end there, found among
the known pieces that a search automaton reports, and so a pointer back to
where that piece starts. Only positions within the longest
piece's length can still be reached. When the pointers of all of them lead
through one boundary, everything before it is final and its ids are given out.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import Memo, map_texts

MARK = "▁"
BEFORE_MARKS = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
BESIDE_LETTERS = regex.compile(rf"{MARK}*+(?:\p{{L}}+|[^\p{{L}}{MARK}]+)?+")


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class PieceModel:
    """Pieces and scores of a SentencePiece merge model, with its own encoder and decoder."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=path)
        ids = range(source.get_piece_size())
        self.names = [source.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: source.get_score(i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.byte_values = {i: b for b, i in self.bytes.items()}
        self.hidden = {i for i in ids if source.is_control(i)}
        self.sizes = [len(name) for name in self.names]
        self.longest = max(map(len, self.ids), default=1)
        # Where no piece crosses from letters to other characters or back, texts can be cut there too.
        self.cuts = BESIDE_LETTERS if all(BESIDE_LETTERS.fullmatch(piece) for piece in self.ids) else BEFORE_MARKS
        self.endings = Automaton()
        for piece in self.ids:
            self.endings.add_word(piece, self.ids[piece])
        self.endings.make_automaton()
        self.edges = Memo(self.merge_edges, 100_000)
        # By the ids of two neighbours in one number, which takes less room than a pair.
        self.neighbours = Memo(lambda ids: self.stay_apart((self.names[ids >> 32], self.names[ids & 0xFFFFFFFF])), 600_000)
        self.chunks = Memo(lambda chunk: pack_ids(self.stream(chunk)), 1_000_000)

    def merge_edges(self, text: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]], bool]:
        """Merge the characters of ``text``, the best score first, until no merge is left.

        Returns the parts that stood first and those that stood last, each with
        the score of the merge that ended it, and whether one part is left and
        scores only fell on the way.
        """
        parts, firsts, lasts, before, falling = list(text), [], [], np.inf, True
        while len(parts) > 1:
            score, i = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            if i == 0:
                firsts.append((parts[0], score))
            if 2 - i == len(parts):
                lasts.append((parts[-1], score))
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
            before, falling = score, falling and score <= before
        return [*firsts, (parts[0], -np.inf)], [*lasts, (parts[-1], -np.inf)], falling and len(parts) == 1

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two neighbouring pieces gives these two again.

        It does unless a merge across their border comes first at some moment,
        so the parts beside the border are followed from merge to merge.
        """
        one, two = pair
        (_, lasts, one_falls), (firsts, _, two_falls) = self.edges[one], self.edges[two]
        if not (one_falls and two_falls):
            firsts, lasts, _ = self.merge_edges(one + two)
            return (firsts[-1][0], lasts[-1][0]) == pair
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lasts[i], firsts[j]
            across = self.scores.get(left + right, -np.inf)
            if across > left_ends and across >= right_ends:
                return False
            if left_ends == right_ends == -np.inf:
                return True
            if left_ends >= right_ends:  # of equal scores the leftmost merges first
                i += 1
            else:
                j += 1

    def stream(self, text: str) -> Iterator[int]:
        """Ids of marked text, each given out once no later character can change it."""
        last: dict[int, int] = {}  # by position of a character in the window: the piece that ends with it, if it is a known one
        neighbours, sizes, window, done = self.neighbours, self.sizes, 2 * self.longest, 0
        for end, piece in self.endings.iter(text):
            if end in last:
                continue
            before = end - sizes[piece]
            if before in last and not neighbours[last[before] << 32 | piece]:
                continue  # with nothing before it, or a character without a piece, a piece always stands
            last[end] = piece
            if end - done < window:
                continue  # too few characters wait for their ids to look for a boundary
            alive = set(range(end - self.longest + 1, end + 1))
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(latest - (sizes[last[latest]] if latest in last else 1))
            boundary = alive.pop() + 1
            if boundary > done:
                yield from self.path(text, last, done, boundary)
                last = {p: x for p, x in last.items() if p >= boundary - 1}
                done = boundary
        yield from self.path(text, last, done, len(text))

    def path(self, text: str, last: dict[int, int], begin: int, end: int) -> list[int]:
        """Ids of the pieces that lead from ``begin`` to ``end``; a character without a piece gives those of its bytes."""
        found: list[int] = []
        while end > begin:
            if end - 1 in last:
                found.append(last[end - 1])
                end -= self.sizes[last[end - 1]]
            else:
                end -= 1
                found += [self.bytes[b] for b in reversed(text[end].encode("utf-8", "replace"))]
        return found[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a space is put before the text, none for an empty one.

        No piece crosses from another character to a space mark, so each
        stretch up to the next space or cut is encoded once and remembered.
        """
        return b"".join(map(self.chunks.__getitem__, self.cuts.findall(MARK + text.replace(" ", MARK)))) if text else b""

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: byte pieces become bytes, marks spaces, and the space put before the text goes."""
        out = b"".join(map(self.piece_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.decode("utf-8", "replace").replace(MARK, " ")[1:]

    @property
    def piece_bytes(self) -> list[bytes]:
        if not hasattr(self, "_piece_bytes"):
            self._piece_bytes = [
                bytes([self.byte_values[i]]) if i in self.byte_values else b"" if i in self.hidden else name.encode()
                for i, name in enumerate(self.names)]
        return self._piece_bytes


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model for each file in a worker process, shared by its tasks."""
    return PieceModel(path)


def encode_pieces(df: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of each text as packed unsigned 32-bit integers, to the columns ``keep``.

    Null and empty texts give no ids.
    """
    return map_texts(df, keep, text, "ids binary", lambda: lambda texts: [[piece_model(model).encode(t) for t in texts]])


def decode_pieces(df: DataFrame, model: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """Add ``text``, decoded from packed ``ids``; null ids give an empty text.

    Spaces in the original that were written as the mark ``▁`` come back as spaces.
    """
    packed = df.select(*[F.col(f"`{c}`") for c in keep], F.base64(F.col(f"`{ids}`")).alias("_ids"))

    def decoded(rows: list[str | None]) -> list[list[str]]:
        from base64 import b64decode

        return [[piece_model(model).decode(b64decode(r or "")) for r in rows]]

    return map_texts(packed, keep, "_ids", "text string", lambda: decoded)
