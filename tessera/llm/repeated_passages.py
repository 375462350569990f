"""Removal of passages that repeat within or across documents.

A window is a string of ``length`` bytes, the start of a suffix.  Suffixes are put in order by a radix
sort, the leading bytes first and eight a pass, and never beyond ``length``: after each pass those alone
in their group leave, and the groups left at the end are the repeated windows.

Most windows never need that.  Of all short strings in a window, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, and neighbouring windows mostly share one, so they travel as one run.

1. A run with an anchor that no other text comes with is unique.  Of runs with equal texts, all but the
   first hold only repeated windows.
2. First runs whose anchor also comes with other texts are sorted, with all others of that anchor.  Where
   an anchor has very many texts, its windows are dealt out one by one.

Anchors and the texts of runs are compared by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.packed import PACKED, bucket_count, for_each_bucket, pack
from tessera.session import checkpointed

ANCHOR = 32
# Texts of an anchor that one task sorts; with more of them, windows are dealt out singly.
MOST_TEXTS = 1 << 15
# Bytes that a pass of the sort looks at.
DIGIT = 8
# Window starts worked on at once, so that a very long text needs no more memory than this many numbers.
BLOCK_BITS = 18
BLOCK = 1 << BLOCK_BITS

_random = np.random.default_rng(100)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashes:
    """Hashes of any string of a block of bytes, from running sums; equal strings have equal hashes."""

    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, block: np.ndarray, most: int):
        if most not in self.powers:
            self.powers[most] = _powers(BASE, most), _powers(pow(BASE, -1, 1 << 64), most)
        up, self.down = self.powers[most]
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[block] * up[: len(block)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start]
        found ^= found >> np.uint64(32)
        return found * MIX


def _blocks(body: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first window start, bytes) of stretches that hold all windows of a text once."""
    data = np.frombuffer(body, np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, data[at : at + BLOCK + length - 1]


def window_runs(body: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, text hash, first window, windows) of each run of windows with one anchor."""
    parts = []
    for at, block in _blocks(body, length):
        hashes = Hashes(block, BLOCK + length)
        anchors = hashes.of(slice(0, len(block) - ANCHOR + 1), slice(ANCHOR, len(block) + 1))
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        low = np.uint64((1 << BLOCK_BITS + 1) - 1)
        least, width, reach = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1, 1
        while reach * 2 <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        parts.append((anchors[place[first]], hashes.of(first, first + count + length - 1), at + first, count))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))


def _seen_in_batch(group: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether an equal (group, text) stands earlier; rows are in the order of their documents."""
    by = np.lexsort((np.arange(len(text)), text, group))
    same = (np.diff(group[by]) == 0) & (np.diff(text[by]) == 0)
    seen = np.zeros(len(text), bool)
    seen[by[1:][same]] = True
    return seen


# A run whose text stood earlier in its batch has no text.
RUN = "id long, tie long, anchor long, text long, start int, windows int"


def _rows(docs: list[tuple], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs of a batch of documents; one seen before in the batch is settled, and goes to a group of its own."""
    sizes = [len(f[0]) for f in found]
    anchor, text, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
    seen = _seen_in_batch(anchor, text)
    ids, ties = (np.repeat(np.array(c, np.int64), sizes) for c in zip(*docs, strict=True))
    anchor = np.where(seen, (ties.view(np.uint64) + start.astype(np.uint64)) * MIX, anchor)
    arrays = [ids, ties, anchor.view(np.int64), np.where(seen, 0, text.view(np.int64)), start.astype(np.int32), count.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=[c.split()[0] for c in RUN.split(", ")])


def _in_order(b: pa.RecordBatch) -> list[int]:
    return sorted(range(b.num_rows), key=lambda i, ids=b.column(0).to_pylist(), ties=b.column(1).to_pylist(): (ids[i], ties[i]))


def _settled(runs: DataFrame) -> DataFrame:
    """Per document the runs whose windows all repeat earlier ones, and those still open: with their anchor, and whether it has very many texts."""
    group = Window.partitionBy("anchor")
    line = group.orderBy("text")
    sorted_runs = runs.repartition("anchor").sortWithinPartitions("anchor", "text", "id", "tie", "start")
    # Repeated rows of a document share a rank, and a set holds their runs once.
    judged = sorted_runs.withColumn("repeats", (F.col("text") == 0) | (F.rank().over(Window.partitionBy("anchor", "text").orderBy("id", "tie", "start")) > 1))
    judged = judged.withColumn("texts", F.dense_rank().over(line)).withColumn("texts", F.max("texts").over(group))
    kept = judged.where(F.col("repeats") | (F.col("texts") > 1))
    is_open = ~F.col("repeats")
    run = F.struct("start", "windows", F.when(is_open, F.col("anchor")).alias("anchor"), F.when(is_open, F.col("texts") > MOST_TEXTS).alias("spread"))
    return kept.groupBy("id", "tie").agg(F.collect_set(run).alias("runs"))


def sort_windows(bodies: list[np.ndarray], length: int) -> np.ndarray:
    """Numbers of the windows that equal an earlier one, where all windows of ``bodies`` are numbered in turn."""
    text = np.concatenate([*bodies, np.zeros(DIGIT, np.uint8)])
    sizes = np.array([len(b) for b in bodies])
    counts = sizes - length + 1
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    digits = np.lib.stride_tricks.sliding_window_view(text, DIGIT)
    left, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, length, DIGIT):
        digit = digits[at[left] + min(depth, max(0, length - DIGIT))].view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        group = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])))[: len(left)]
        shared = np.bincount(group)[group] > 1
        left, group = left[shared], group[shared]
    return np.sort(left[np.diff(group, prepend=-1) == 0])


def _sorted_runs(length: int):
    def repeats(rows: pa.Table) -> pa.Table:
        """Runs of repeated windows among all open runs of a bucket; a run without a body was settled before."""
        rows = rows.sort_by([("id", "ascending"), ("tie", "ascending"), ("start", "ascending")])
        settled, rows = rows.filter(pc.equal(pc.binary_length(rows["body"]), 0)), rows.filter(pc.greater(pc.binary_length(rows["body"]), 0))
        parts = [(settled, np.arange(len(settled)), np.zeros(len(settled), np.int64), np.ones(len(settled), np.int64))]
        if len(rows):
            bodies = [np.frombuffer(b, np.uint8) for b in rows["body"].to_pylist()]
            firsts = np.cumsum([0, *(len(b) - length + 1 for b in bodies)])
            found = sort_windows(bodies, length)
            of = np.searchsorted(firsts, found, "right") - 1
            begins = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0))
            parts.append((rows, of[begins], (found - firsts[of])[begins], np.diff(begins, append=len(found))))
        out = []
        for table, of, offset, windows in parts:
            start = table["start"].to_numpy()[of] + offset
            out.append(pa.table({"id": table["id"].take(pa.array(of)), "tie": table["tie"].take(pa.array(of)), "start": pa.array(start, pa.int32()), "windows": pa.array(windows, pa.int32())}))
        return pa.concat_tables(out)

    return repeats


def remove_repeats(df: DataFrame, key: str, text: str, length: int = 100) -> DataFrame:
    """What is left of each text without the bytes of repeated windows.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document
    with a smaller id, or before it in the same one; strings are judged on the input.  Null texts
    are empty.  Rows that repeat an id and its text count as one document and get equal
    results; different texts with one id are taken in the order of a hash.  A null id comes first.

    Returns id, n_bytes, n_removed, n_spans (removed stretches) and kept (the bytes that stay).
    """
    lowest = F.lit(-(2**63)).cast("long")
    texts = df.select(F.coalesce(F.col(key).cast("long"), lowest).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    texts = texts.withColumn("tie", F.xxhash64("body"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order, bodies = _in_order(b), b.column(2)
            docs = {(b.column(0)[i].as_py(), b.column(1)[i].as_py()): i for i in order}
            yield _rows(list(docs), [window_runs(bodies[i].as_py(), length) for i in docs.values()])

    def open_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs = {(b.column(0)[i].as_py(), b.column(1)[i].as_py()): i for i in _in_order(b)}
            rows, seen = [], set()
            for (doc, tie), i in docs.items():
                body = b.column(2)[i].as_py()
                for run in sorted(b.column(3)[i].as_py(), key=lambda r: r["start"]):
                    start, windows = run["start"], run["windows"]
                    if not run["spread"]:
                        rows.append((doc, tie, start, body[start : start + windows + length - 1], run["anchor"]))
                        continue
                    for at in range(start, start + windows):
                        # Of equal windows in a batch, the first speaks for all.
                        window = body[at : at + length]
                        rows.append((doc, tie, at, b"" if window in seen else window, at if window in seen else zlib.crc32(window)))
                        seen.add(window)
            if rows:
                *columns, keys = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
                batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["id", "tie", "start", "body"])
                yield pack(batch, np.array(keys, np.int64) % buckets)

    buckets = bucket_count(df.sparkSession)
    first = checkpointed(_settled(texts.select("id", "tie", "body").mapInArrow(runs, RUN)))
    still_open = first.select("id", "tie", F.filter("runs", lambda r: r["anchor"].isNotNull()).alias("open")).where(F.size("open") > 0)
    # Both joins read the texts in one layout, so that they are shuffled once.
    bodies = texts.join(still_open.hint("shuffle_hash"), ["id", "tie"]).select("id", "tie", "body", "open").mapInArrow(open_bodies, PACKED)
    sorted_out = for_each_bucket(bodies, _sorted_runs(length), "id long, tie long, start int, windows int").select("id", "tie", F.struct("start", "windows").alias("run"))
    settled = first.select("id", "tie", F.explode("runs").alias("run")).where("run.anchor is null").select("id", "tie", F.struct("run.start", "run.windows").alias("run"))
    found = settled.union(sorted_out).groupBy("id", "tie").agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            results = [_without(body.as_py(), r.as_py() or [], length) for body, r in zip(b.column(1), b.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, t) for c, t in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(found.hint("shuffle_hash"), ["id", "tie"], "left").select(F.nullif("id", lowest).cast(df.schema[key].dataType).alias("id"), "body", "runs")
    return joined.mapInArrow(cut, f"id {df.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(body: bytes, runs: list[dict], length: int) -> tuple[int, int, int, bytes]:
    kept, at, removed, spans = [], 0, 0, 0
    for start, end in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in runs):
        if start > at or not spans:
            kept.append(body[at:start])
            spans += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    return len(body), removed, spans, b"".join([*kept, body[at:]])
