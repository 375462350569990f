"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits are linked.

Meet in the middle: each distinct fingerprint sends out every value within half of the maximum
distance.  Two fingerprints within the maximum share at least one of these values, and a value
gathers only fingerprints of its own small ball, however many documents carry them.  Colliding
pairs are then verified, and linked fingerprints are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.packed import bucket_count
from tessera.session import checkpointed

BITS = 64
SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Bits set in over half of the hashes of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    size = min(shingle, len(words))
    spans = zip(starts, (ends[size - 1 :] - 1).tolist(), strict=False)
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
    ones = sum(np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) for each row; texts never leave their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in b.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view("<i8"))], names=["id", "fingerprint"])

    return df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {df.schema[key].dataType.simpleString()}, fingerprint long")


def _masks(radius: int) -> list[int]:
    """All 64-bit numbers with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct ``fingerprint`` values within ``distance`` bits.

    For an even distance all members of a ball are close to each other, so each is linked to the
    ball's smallest: a chain of such links joins every close pair.  For an odd distance a ball of
    the larger half can hold values too far apart, and each pair in it is verified.
    """
    half = (distance + 1) // 2
    variants = F.transform(F.lit(_masks(half)), lambda m: m.bitwiseXOR(F.col("fingerprint")))
    # Each fingerprint grows into many rows, so even a small table is spread over all tasks first.  The hash
    # keeps Spark from leaving that step out, as it does where rows already lie by the same column.
    spread = prints.select("fingerprint").distinct().repartition(bucket_count(prints.sparkSession), F.xxhash64("fingerprint"))
    balls = spread.select("fingerprint", F.explode(variants).alias("variant"))
    if distance % 2 == 0:
        groups = balls.groupBy("variant").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
        pairs = groups.select("a", F.explode("all").alias("b"))
    else:
        groups = balls.groupBy("variant").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
        pairs = groups.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    return pairs.where("a < b").distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for each linked node: root is the smallest node of its component.

    Each pass links all larger neighbours of a node, then all smaller ones, to the smallest node
    around; the number of passes grows with the logarithm of a component's diameter.
    """
    links = checkpointed(pairs.select(F.col("a").alias("low"), F.col("b").alias("high")))
    before = None
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("least").alias("low"), F.explode(F.array("high", "low")).alias("high"))
        links = checkpointed(small.where("low < high").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and component of every row of ``df``.

    Texts are lower-cased in A-Z and cut into words at ASCII white space; a text shorter than
    ``shingle`` words is one shingle, and one without words has fingerprint 0, which links like
    any other.  Rows with equal fingerprints belong together, so repeated rows do too.

    Returns id, fingerprint, and component_id, the smallest non-null key that can be reached over
    links of at most ``distance`` differing bits.
    """
    rows = checkpointed(fingerprints(df, key, text, shingle))
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(close_pairs(firsts, distance)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
