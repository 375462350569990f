"""Near duplicates, repeated passages and vector search against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tessera.llm.repeated_passages import remove_repeats, sort_windows
from tessera.llm.simhash import close_pairs, near_duplicates, simhash
from tessera.llm.vector_search import nearest


def test_simhash_counts_bits_of_all_shingles():
    text = "A rose is a rose is a rose"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    assert simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash("Two words", 3) == xxh64_intdigest("two words", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_components_match_all_pairs(docs, rows):
    out = near_duplicates(docs, "doc_id", "text").collect()
    prints = [(r[0], simhash(r[1], 3)) for r in rows]
    group = {f: f for _, f in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for i, f in prints if i is not None and group[f] == g), default=None) for g in group.values()}
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in out) == Counter((i, f, least[group[f]]) for i, f in prints)


def test_links_join_chains_of_close_fingerprints(spark):
    chain = [0, 0b11, 0b1111, 0b111111, -(2**63), 2**40 - 1]
    for distance, linked in ((1, {0, -(2**63)}), (2, {0, 0b11, 0b1111, 0b111111, -(2**63)})):
        pairs = close_pairs(spark.createDataFrame([(c,) for c in chain], "fingerprint long"), distance).collect()
        assert {x for p in pairs for x in p} == linked


def brute_force(rows, length):
    seen, out = set(), []
    for key, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        body = text.encode()
        gone = bytearray(len(body))
        for at in range(len(body) - length + 1):
            window = body[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        out.append((key, len(body), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), bytes(b for b, g in zip(body, gone, strict=True) if not g)))
    return set(out)


@pytest.mark.parametrize("most_texts", [1 << 15, 2])
def test_repeated_passages_match_brute_force(spark, docs, rows, most_texts, monkeypatch):
    monkeypatch.setattr("tessera.llm.repeated_passages.MOST_TEXTS", most_texts)
    passage = "This sentence was written for the test, and it stands in several documents with more than a hundred bytes. "
    more = [(1000 + i, f"{i} start {passage * (i % 3)} {i} middle {'x' * 60 * i} {passage[i:]}", None, None, None) for i in range(12)]
    df = docs.union(spark.createDataFrame(more, docs.schema))
    out = remove_repeats(df, "doc_id", "text", 100).collect()
    rows = [r for r in rows + more if r[0] is not None]
    assert {(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out if r.id is not None} == brute_force(rows, 100)
    assert len(out) == df.count()


def test_sorted_windows_are_those_that_stood_earlier():
    pick = random.Random(6)
    bodies = ["".join(pick.choices("ab", k=pick.randint(5, 60))).encode() for _ in range(40)] * 2
    for length in (8, 13, 32):
        known, windows = set(), [b[i : i + length] for b in bodies for i in range(len(b) - length + 1)]
        expected = [i for i, w in enumerate(windows) if w in known or known.add(w)]
        kept = [np.frombuffer(b, np.uint8) for b in bodies if len(b) >= length]
        assert sort_windows(kept, length).tolist() == expected


def test_vector_search_finds_most_of_the_nearest(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 8)) * draw.uniform(0.5, 2, size=(1500, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [1.0]), (None, [9.0] * 8), rows[7], (5005, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest(df, "vec_id", "embedding", df.vec_id % 20 == 0, k=10, shard_rows=400).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.id]) < 1e-9
    assert set(found) == set(range(0, 1500, 20)) and all(len(f) == 10 for f in found.values())
    hits = 0
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -scores))[:10]} & {*ids})
    assert hits >= 0.95 * 10 * len(found)


def test_vectors_of_any_length_are_found(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(4000, 32)) * draw.uniform(0.5, 2, size=(4000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.id) for r in nearest(df, "vec_id", "embedding", df.vec_id % 20 == 0, k=20).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    assert len(found & {(20 * q, i) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}) >= 0.9 * 4000


def test_a_very_long_vector_leaves_the_others_found(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[17] *= 100_000
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.id) for r in nearest(df, "vec_id", "embedding", df.vec_id % 20 == 0, k=10).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    nearest_ten = {(20 * q, i) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & nearest_ten) >= 0.98 * 750
    assert {q for q, i in found if i == 17} == {q for q, i in nearest_ten if i == 17}


def test_empty_tables(spark, nothing):
    assert near_duplicates(nothing, "doc_id", "text").count() == 0
    assert remove_repeats(nothing, "doc_id", "text").count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest(none, "vec_id", "embedding", none.vec_id > 0).count() == 0
