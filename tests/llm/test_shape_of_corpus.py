"""Sharding, packing and mixing: laws that hold for every row."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.mixing import mix_sources, source_targets
from tessera.llm.packing import pack_documents, word_ids
from tessera.llm.sharding import shard_by_bytes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_hold_all_rows_in_near_equal_bytes(docs, rows):
    out = shard_by_bytes(docs, "doc_id", "text", 4, carry=["source"]).collect()
    expected = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode()), r[2]) for r in rows)
    assert Counter((r.id, r["size"], r.text_crc32, r.carried.source) for r in out) == expected
    slots, sizes = defaultdict(list), Counter()
    for r in out:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(r["size"] for r in out)
    assert all(abs(s - sum(sizes.values()) / 4) <= longest for s in sizes.values())


def test_small_groups_of_equal_texts_stay_in_one_shard(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "repeat(string(id div 4), 20) as text")
    found = shard_by_bytes(df, "doc_id", "text", 5).groupBy("text_crc32").agg({"shard": "min", "id": "count"}).count()
    parted = shard_by_bytes(df, "doc_id", "text", 5).select("text_crc32", "shard").distinct().count()
    assert parted == found == 1000


def test_pieces_rebuild_the_token_ids(docs, rows):
    length, tokenizer = 128, Tokenizer.from_file(TOKENIZER)
    out = pack_documents(docs, "doc_id", "text", TOKENIZER, length=length, open_windows=8).collect()
    expected = Counter()
    for r in rows:
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), length):
            piece = ids[at : at + length]
            expected[r[0], at, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((r.id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in out) == expected
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= length
    assert sum(r.length for r in out) > 0.9 * length * len(sequences)


def test_control_characters_are_tokens():
    tokenizer, known = Tokenizer.from_file(TOKENIZER), word_ids(TOKENIZER)
    for text in ("a\x1cb \x1f c", "\x1e", "x\x85y\xa0z\u2003\x1d!", "plain words"):
        assert np.frombuffer(known.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mixture_comes_near_its_targets(docs, rows):
    out = mix_sources(docs, "doc_id", "text", "source", [3, 1, 2]).collect()
    assert Counter(r.id for r in out) == Counter(r[0] for r in rows)
    assert all(0 <= r.copies <= 2 and r["size"] == len((dict((x[0], x[1]) for x in rows if x[0] is not None).get(r.id) or "").split()) for r in out if r.id is not None)
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    again = mix_sources(docs.repartition(7), "doc_id", "text", "source", [3, 1, 2]).collect()
    assert Counter((r.id, r.copies) for r in again) == Counter((r.id, r.copies) for r in out)


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    # 315 words: a is full at 20, c has none; b and the null source share 295 as 1 to 3, and the latter is full at 200.
    assert found == {"a": 20.0, "c": 0.0, None: 200.0, "b": 95.0}


def test_empty_tables(nothing):
    assert shard_by_bytes(nothing, "doc_id", "text", 4).count() == 0
    assert pack_documents(nothing, "doc_id", "text", TOKENIZER).count() == 0
    assert mix_sources(nothing, "doc_id", "text", "source", [1]).count() == 0
