"""Byte-level tokens, term audit and exact clusters, against other libraries and brute force."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import time
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from support import assert_same_rows, data_folder
from tessera.llm.byte_bpe import PATTERN, Vocabulary, decode_ids, encode_texts
from tessera.llm.centroids import cluster_vectors, curve_places
from tessera.llm.queries import SOURCE_AUDIT_SQL, audit_document_sources, cluster_embeddings
from tessera.llm.source_audit import audit_sources

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_another_encoder_and_decode_to_the_text(docs, rows, tokenizer):
    encoded = encode_texts(docs.withColumnRenamed("size", "ids"), "text", RANKS)
    assert encoded.columns == ["doc_id", "source", "shard", "ids"]
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((r[0], tuple(tokenizer.encode_ordinary(r[1] or ""))) for r in rows)
    decoded = decode_ids(encoded, "ids", RANKS).collect()
    assert Counter((r.doc_id, bytes(r.text)) for r in decoded) == Counter((r[0], (r[1] or "").encode()) for r in rows)


def test_long_pieces_and_odd_blanks_are_encoded_alike(tokenizer, monkeypatch):
    pick, vocabulary = random.Random(2), Vocabulary(RANKS)
    texts = ["a" * 5000, "".join(pick.choices("abcäß漢字🙂", k=20_000)), "".join(pick.choices("ab \t\n 　'sé1.", k=5000)), " ", "\n\n ", "it's 'll 12 345  x\x1c\x85"]
    for block in (1 << 20, 50):
        monkeypatch.setattr("tessera.llm.byte_bpe.BLOCK", block)
        for text in texts:
            ids = np.frombuffer(vocabulary.encode(text), np.int32).tolist()
            assert ids == tokenizer.encode_ordinary(text) and vocabulary.decode(ids) == text.encode()


def test_ids_are_decoded_without_a_step_in_python_for_each():
    vocabulary = Vocabulary(RANKS)
    ids = pa.array(np.random.default_rng(1).integers(0, len(vocabulary.ranks), 1_000_000), pa.int32())
    start = time.process_time()
    listed = ids.to_pylist()
    middle = time.process_time()
    text = vocabulary.decode(ids)
    assert time.process_time() - middle < middle - start
    token_of = {rank: token for token, rank in vocabulary.ranks.items()}
    assert text == b"".join(map(token_of.__getitem__, listed))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_source_audit_matches_sql(spark, folder):
    tables = duckdb.connect()
    tables.read_parquet(os.path.join(data_folder(folder), "documents.parquet")).create_view("documents")
    assert_same_rows(audit_document_sources(spark, data_folder(folder)), tables, SOURCE_AUDIT_SQL, 0)


def test_terms_of_several_chunks_count_a_document_once(spark, nothing):
    rows = [("en", "a", "Foo foo-bar, (foo) x1y")] * 2 + [("en", "b", "FOO? é É"), ("en", None, None), (None, "a", "foo foo foo")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, term string").repartition(2)
    found = audit_sources(df, "lang", "source", "text", least=3).collect()
    # Only foo is in three English documents: its share is the same everywhere.
    assert sorted((r.lang, r.source, r.item, r.value) for r in found) == sorted((("en", a, b, 0) for a, b in itertools.permutations(["", "a", "b"], 2)))
    again = audit_sources(df, "lang", "source", "text", least=2).where("part = 'term'").collect()
    assert {(r.source, r.item) for r in again} == {("a", "bar"), ("a", "x"), ("a", "y")}
    assert audit_sources(nothing, "size", "source", "text").count() == 0


def test_the_curve_visits_neighbouring_cells_in_turn():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        line = cells[np.lexsort(curve_places(cells, bits).T[::-1])]
        assert (np.abs(np.diff(line, axis=0)).sum(1) == 1).all()


def plain_clusters(rows, k, rounds, width):
    """The same rounds in Python's own whole numbers."""
    points = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for last in range(rounds + 1):
        cluster = [min(range(len(centroids)), key=lambda n, v=v: (distance(v, centroids[n]), n)) for _, v in points]
        if last == rounds:
            break
        for n in range(len(centroids)):
            if own := [v for (_, v), c in zip(points, cluster, strict=True) if c == n]:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, c, distance(v, centroids[c]), tuple(centroids[c])) for (i, v), c in zip(points, cluster, strict=True)]
    sums = Counter()
    for _, c, d, _ in found:
        sums[c] += d
    return Counter((i, c, d, sums[c], sum(sums.values()), centroid) for i, c, d, centroid in found)


def test_clusters_match_plain_rounds(spark):
    draw = np.random.default_rng(4)
    points = (draw.normal(size=(12, 6))[draw.integers(0, 12, 900)] + draw.normal(size=(900, 6)) / 9).tolist()
    odd = [(901, None), (902, [1.0]), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [0.0] * 6), (907, [9e5] * 6), (None, [0.1] * 6), (None, None)]
    rows = [*enumerate(points), *odd, *[(908 + i, points[0]) for i in range(300)], (5, points[5]), (5, points[5])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for k, some in ((7, df), (16, df.where("vec_id between 900 and 910"))):
        out = cluster_vectors(some, "vec_id", "embedding", k=k, width=6).collect()
        kept = rows if k == 7 else [r for r in rows if r[0] and 900 <= r[0] <= 910]
        assert Counter((*r[:5], tuple(r.centroid)) for r in out) == plain_clusters(kept, k, 3, 6)
    assert cluster_vectors(df.limit(0), "vec_id", "embedding").count() == 0


def test_all_embeddings_are_clustered(spark):
    vectors = spark.read.parquet(os.path.join(data_folder("sf0.001"), "embeddings.parquet"))
    expected = plain_clusters([(r.vec_id, r.embedding) for r in vectors.collect()], 16, 3, 64)
    found = cluster_embeddings(spark, data_folder("sf0.001")).collect()
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert Counter(map(tuple, found)) == Counter({(*r[:5], digest(r[5])): n for r, n in expected.items()})
