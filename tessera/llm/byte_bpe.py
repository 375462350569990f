"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

A text is split by a pattern, and each piece is merged by itself: again and again the two
neighbouring tokens whose joint string has the lowest rank become one, the leftmost first.
A segment tree over the byte positions of a piece holds the lowest pair of every stretch.  The
next merge stands at its root, and a merge changes only three leaves and the nodes above them,
so that a long piece without a break takes n log n steps.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tessera.llm.rows import map_column

# The split pattern that the ranks were made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single blank between others always begins a piece, so a long text can be cut there.
CUT = regex.compile(r"(?<=\S)\s(?=\S)")
BLOCK = 1 << 20
CACHED_PIECES, CACHED_LENGTH = 500_000, 64
# Children of a node of the segment tree; most pieces then fit one node.
CHILDREN = 16


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece. ``ranks`` holds every single byte and every string that merges may form."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    # A live token begins at a byte position; these lead to the next and the one before.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # A pair is its rank and then its position, as one number; ``none`` is above all of them.
    none = len(ranks) * n
    leaves = [none if (rank := rank_of(piece[at : at + 2])) is None else rank * n + at for at in range(n - 1)] + [none]
    levels = []
    below = leaves
    while not levels or len(below) > 1:
        above = [min(below[at : at + CHILDREN]) for at in range(0, len(below), CHILDREN)]
        levels.append((below, above))
        below = above
    root = below
    while root[0] != none:
        at = root[0] % n
        gone = after[at]
        after[at] = end = after[gone]
        before[end] = at
        leaves[gone] = none
        rank = rank_of(piece[at : after[end]]) if end < n else None
        leaves[at] = none if rank is None else rank * n + at
        low = at
        if at:
            low = before[at]
            rank = rank_of(piece[low:end])
            leaves[low] = none if rank is None else rank * n + low
        middle, high = at, gone
        # The paths of the three leaves soon meet on their way up.
        for below, above in levels:
            low, middle, high = low // CHILDREN, middle // CHILDREN, high // CHILDREN
            above[low] = min(below[low * CHILDREN : low * CHILDREN + CHILDREN])
            if high != low:
                above[middle] = min(below[middle * CHILDREN : middle * CHILDREN + CHILDREN])
                above[high] = min(below[high * CHILDREN : high * CHILDREN + CHILDREN])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Vocabulary(dict):
    """Piece -> its ids as 32-bit numbers in bytes; pieces met before need no second merge."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        token_of = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([token_of.get(rank) for rank in range(max(token_of) + 1)], pa.binary())
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_piece(piece.encode(), self.ranks), np.int32).tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        parts, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK) if len(text) - at > BLOCK else None
            end = cut.start() if cut else len(text)
            parts += map(self.__getitem__, self.pattern.findall(text, at, end))
            at = end
        return b"".join(parts)

    def decode(self, ids: pa.Array | list[int]) -> bytes:
        tokens = self.tokens.take(pa.array(ids, pa.int32()) if isinstance(ids, list) else ids)
        if tokens.null_count:
            raise KeyError("an id without a token")
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")[0].as_py()


_vocabularies: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a Python worker, kept for its later tasks."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def encode_texts(df: DataFrame, text: str, ranks: str, ids: str = "ids") -> DataFrame:
    """``df`` with its column ``text`` replaced by ``ids``, the token ids of each whole text.

    ``ranks`` is a file of base64 tokens and ranks that executors can open.  A null or empty text
    has no ids, and there are no special tokens.  Every row stays, repeated or not.
    """

    def encode(texts: pa.Array) -> pa.Array:
        known = vocabulary(ranks)
        found = [known.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return map_column(df, text, ids, "array<int>", encode)


def decode_ids(df: DataFrame, ids: str, ranks: str, text: str = "text") -> DataFrame:
    """``df`` with its column ``ids`` replaced by ``text``, the bytes that the ids stand for; null ids give no bytes."""

    def decode(lists: pa.Array) -> pa.Array:
        known = vocabulary(ranks)
        return pa.array([known.decode(x.values if x.is_valid else []) for x in lists], pa.binary())

    return map_column(df, ids, text, "binary", decode)
