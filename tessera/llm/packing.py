"""Token sequences of one length, packed online with a bounded number of open windows.

Each task tokenises its documents and packs them as they come.  Full windows' worth of a
long document become sequences at once; its remainder goes to the open window that it fills
best.  When it fits nowhere and all windows are taken, the fullest window is emitted.  The
windows still open when a task ends are merged, best fit again, with those of other tasks.
Only one short row per piece leaves a task, never the token ids.
"""

from __future__ import annotations

import itertools
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import checkpointed

ID_BYTES = 4
CACHED_WORDS = 1_000_000
# Control characters that str.split takes for white space, unlike tokenizers.
SEPARATORS, BLANKS = re.compile(r"[\x1c-\x1f]"), re.compile(r"[^\S\x1c-\x1f]+")
# ASCII punctuation but the apostrophe, which can belong to a word.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Tasks whose open windows are merged together; bounds a merge to this many times the open windows.
MERGED_TASKS = 64

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Word -> its token ids as little-endian 32-bit bytes, for tokenizers that drop white space.

    Such a tokenizer treats each word by itself, so a word seen before needs no second run.  If it
    also ignores case and parts letters from the marks around them, which is tried out first, a
    word in Latin letters is looked up without marks and capitals, and goes straight to the model.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.IGNORECASE)
        if self._plain("a b") != self._plain("a") + self._plain("b"):
            raise ValueError("packing needs a tokenizer that drops white space between words")
        self.letters = {c: "".join(self._parts(c)) for c in map(chr, range(256)) if c.isalpha() and c == c.lower()}
        every = "".join(self.letters)
        self.plain_letters = self._parts(every) == ["".join(self.letters.values())] and self._plain(f"(.{every.upper()}!?") == self._plain("(.") + self._plain(every.upper().lower()) + self._plain("!?")

    def _plain(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _parts(self, word: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, word: str) -> bytes:
        lower = word.lower() if self.plain_letters and max(word) < "\u0100" else ""
        letters = lower.strip(MARKS)
        if self.special.search(word):
            ids = self._plain(word)
        elif letters.isalpha() and letters != word:
            at = lower.index(letters)
            ids = self[lower[:at]] + self[letters] + self[lower[at + len(letters) :]]
        else:
            parts = ["".join(map(self.letters.__getitem__, word))] if letters.isalpha() else self._parts(word)
            ids = self._bytes([t.id for part in parts for t in self.tokenizer.model.tokenize(part)])
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, BLANKS.split(text) if SEPARATORS.search(text) else text.split()))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of a Python worker, kept for its later tasks."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


class OpenWindows:
    """At most ``most`` open windows, found by their free room."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.room: list[tuple[int, int]] = []
        self.items: dict[int, list] = {}
        self.numbers = itertools.count()

    def place(self, size: int, item) -> list | None:
        """Put ``item``, shorter than a window, where it leaves the least room; returns the items of a window that this completes or pushes out."""
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            room, number = self.room.pop(at)
            self.items[number].append(item)
            if room == size:
                return self.items.pop(number)
            insort(self.room, (room - size, number))
            return None
        pushed_out = self.items.pop(self.room.pop(0)[1]) if len(self.room) >= self.most else None
        number = next(self.numbers)
        self.items[number] = [item]
        insort(self.room, (self.length - size, number))
        return pushed_out


def _emit(rows: list[list], pieces: list, sequence: int, is_open: bool) -> None:
    offset = 0
    for piece in pieces:
        rows.append([*piece, sequence, offset, is_open])
        offset += piece[2]


def pack_documents(df: DataFrame, key: str, text: str, tokenizer: str, length: int = 2048, end_id: int = 1, open_windows: int = 256) -> DataFrame:
    """Pack every document of ``df`` into sequences of at most ``length`` tokens.

    A document is the ids of its text by the tokenizer file ``tokenizer``, then ``end_id``; a
    null or empty text is that one id.  Documents longer than a sequence are cut every
    ``length`` ids, and only there.  Repeated rows and null keys are packed like any others,
    and an empty table gives an empty result.

    Returns one row per piece: id, start (ids of the document before it), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset in the sequence.
    """
    key_type = df.schema[key].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, windows = word_ids(tokenizer), OpenWindows(length, open_windows)
        numbers = itertools.count(TaskContext.get().partitionId() << 32)

        def batch(rows: list[list]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], ids_type), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.bool_())], names=names)

        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "open"]
        ids_type = pa.int64()
        for b in batches:
            ids_type, rows = b.column(0).type, []
            for doc, body in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                ids = ids_of.of(body.as_py() or "") + end
                total = len(ids) // ID_BYTES
                for start in range(0, total, length):
                    cut = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    piece = (doc, start, len(cut) // ID_BYTES, zlib.crc32(cut), total)
                    if window := [piece] if piece[2] == length else windows.place(piece[2], piece):
                        _emit(rows, window, next(numbers), False)
            if rows:
                yield batch(rows)
        rows = []
        for window in windows.items.values():
            _emit(rows, window, next(numbers), True)
        if rows:
            yield batch(rows)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["sequence_id", "offset"], kind="stable")
        sizes = pieces.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
        room, moved = [], {}
        for sequence, size in sizes.items():
            at = bisect_left(room, (size, -1))
            free, target = room.pop(at) if at < len(room) else (length, sequence)
            moved[sequence] = (target, length - free)
            if free > size:
                insort(room, (free - size, target))
        pieces["offset"] += pieces["sequence_id"].map({k: v[1] for k, v in moved.items()})
        pieces["sequence_id"] = pieces["sequence_id"].map({k: v[0] for k, v in moved.items()})
        return pieces

    # Stored, since both the finished and the open windows are read from it.
    packed = checkpointed(df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(pack, f"id {key_type}, {PIECE}, open boolean"))
    left = packed.where("open").drop("open").withColumn("id", F.struct("id"))
    group = F.floor(F.shiftright("sequence_id", 32) / MERGED_TASKS)
    merged = left.groupBy(group).applyInPandas(merge, left.schema).withColumn("id", F.col("id.id"))
    return packed.where("not open").drop("open").unionByName(merged)
