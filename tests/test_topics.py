"""Topics of made-up texts, and what training them costs."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.operators import mining, topics


@pytest.fixture(scope="module")
def counted(spark):
    """Texts on one of two subjects with ten terms each, and one without terms."""
    draw, rows = random.Random(5), [(0, Vectors.sparse(20, {}))]
    for i in range(1, 300):
        rows.append((i, Vectors.sparse(20, {10 * (i % 2) + t: float(draw.randint(20, 90)) for t in draw.sample(range(10), 6)})))
    return spark.createDataFrame(rows, StructType([StructField("id", IntegerType()), StructField("counts", VectorUDT())])).repartition(3)


def test_subjects_become_topics(counted, monkeypatch):
    monkeypatch.setattr(topics, "BLOCK", 50)
    weights = topics.fit_topics(counted, "counts", 20, 2, seed=1, rounds=40)
    low, high = sorted(weights[:10].sum(axis=0))
    assert np.allclose(weights.sum(axis=0), 1) and low < 0.1 and high > 0.9
    shares = {r.id: r.s for r in topics.text_shares(counted, ["id"], "counts", weights, "s").collect()}
    assert len(shares) == 300 and shares.pop(0) == [0.5, 0.5]
    assert all(abs(sum(s) - 1) < 1e-9 for s in shares.values())
    assert len({(i % 2, int(np.argmax(s))) for i, s in shares.items()}) == 2


def test_topics_of_many_texts_take_seconds(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(3000)).cast("string")))
    docs = spark.range(0, 80_000, numPartitions=4).select(words.alias("tokens")).persist()
    docs.count()
    start = time.perf_counter()
    assert mining.lda_topics(spark, docs, "tokens").count() == 20
    assert time.perf_counter() - start < 30
    docs.unpersist()
