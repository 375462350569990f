"""Shards of near-equal size, cut by sampled splitters.

Every record gets a place on a line: a hash of its text, then a hash of the record.
Equal texts lie side by side, and no place is so popular that it can't be cut.

1. Keys are drawn with a chance in proportion to record size; quantiles of the draws
   cut the line into ranges of about equal bytes.
2. Exact bytes per range are counted. A range above twice its share is subdivided.
3. Running sums inside each range, on top of the totals of earlier ranges, give each
   record its exact byte position, and the shards are cut at equal byte positions.
   A cut that would part a small group of equal texts moves to the group's edge.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

# A place has 52 bits, which a double holds exactly: 31 of the text, 21 of the record.
TEXT_BITS, RECORD_BITS = 31, 21


def _bucket(df: DataFrame, cuts: list[float], value: str, name: str) -> DataFrame:
    """Adds the number of ``cuts`` at or below ``value``."""
    if not cuts:
        return df.withColumn(name, F.lit(0))
    splits = [-math.inf, *cuts, math.inf]
    return Bucketizer(splits=splits, inputCol=value, outputCol=name).transform(df).withColumn(name, F.col(name).cast("int"))


def _quantile_cuts(draws: list[tuple[float, int]], ranges: int) -> list[float]:
    """Places where the running number of draws passes each multiple of an equal share."""
    share, seen, cuts = sum(n for _, n in draws) / ranges, 0, []
    for place, n in sorted(draws):
        if seen and seen // share < (seen + n) // share and (not cuts or place > cuts[-1]):
            cuts.append(place)
        seen += n
    return cuts


def _range_totals(records: DataFrame) -> list:
    return (
        records.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("place").alias("low"), F.max("place").alias("high"))
        .orderBy("range").collect()
    )


def _positions(records: DataFrame, total: int, ranges: int, draws_per_range: int) -> DataFrame:
    """Adds ``byte_at`` and ``row_at``: what lies before each record on the line."""
    spark = records.sparkSession
    rate = ranges * draws_per_range / total
    drawn = records.select("place", F.floor(F.col("size") * rate + F.rand(11)).alias("n")).where("n > 0").collect()
    cuts = _quantile_cuts([(r.place, r.n) for r in drawn], ranges) if drawn else []
    ranged = _bucket(records, cuts, "place", "range")
    totals = _range_totals(ranged)
    more = []
    for r in totals:
        parts = math.ceil(r.bytes * ranges / total)
        if parts > 2 and r.high > r.low:
            more += [math.floor(r.low + (r.high - r.low) * k / parts) + 0.5 for k in range(1, parts)]
    if more:
        ranged = _bucket(records, sorted({*cuts, *more}), "place", "range")
        totals = _range_totals(ranged)
    before, seen_bytes, seen_rows = [], 0, 0
    for r in totals:
        before.append((r.range, seen_bytes, seen_rows))
        seen_bytes, seen_rows = seen_bytes + r.bytes, seen_rows + r.rows
    offsets = spark.createDataFrame(before, "range int, bytes_before long, rows_before long")
    line = Window.partitionBy("range").orderBy("place", "id", "size")
    return ranged.join(F.broadcast(offsets), "range").select(
        *records.columns,
        (F.col("bytes_before") + F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("byte_at"),
        (F.col("rows_before") + F.row_number().over(line) - 1).alias("row_at"),
    )


def _shard_cuts(placed: DataFrame, total: int, shards: int, slack: float) -> list[float]:
    """Byte positions where shards begin; groups of equal texts up to ``slack`` of a shard stay whole."""
    group = F.floor(F.col("place") / 2**RECORD_BITS)
    first, last = (F.floor(at * shards / total) for at in (F.col("byte_at"), F.col("byte_at") + F.col("size")))
    parted = placed.where(first != last).select(group.alias("g"), "byte_at", "size").collect()
    edges = (
        placed.where(group.isin([r.g for r in parted])).groupBy(group.alias("g"))
        .agg(F.min("byte_at").alias("low"), F.sum("size").alias("bytes")).collect()
    )
    cuts = []
    for k in range(1, shards):
        at = total * k / shards
        for e in edges:
            if e.low < at < e.low + e.bytes and e.bytes <= slack * total / shards:
                at = e.low if at - e.low < e.bytes / 2 else e.low + e.bytes
        cuts.append(float(at))
    return sorted(set(cuts))


def shard_by_bytes(
    df: DataFrame, key: str, text: str, shards: int, ranges: int | None = None, draws_per_range: int = 64, slack: float = 0.01, carry: list[str] | None = None
) -> DataFrame:
    """Deal all rows of ``df`` to ``shards`` shards whose bytes are near equal.

    A row's size is the UTF-8 bytes of its text plus 1; a null text has no bytes.  Shards
    differ by at most a row, or by ``slack`` of a shard where a group of equal texts is kept
    whole; larger groups are cut.  Repeated rows and null keys are rows like any other.  An
    empty table gives an empty result.  Only the ``carry`` columns of ``df`` are kept, together in ``carried``.

    ``ranges`` (default: the session's shuffle partitions) bounds what one task sorts, and
    ``ranges * draws_per_range`` is the expected number of keys that the driver receives.

    Returns id, size, text_crc32, carried (if asked for), shard (from 0) and slot (a gapless
    number from 0 inside the shard).
    """
    carry = carry or []
    body = F.coalesce(F.col(text), F.lit(""))
    place: Column = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS) * 2**RECORD_BITS + F.shiftrightunsigned(F.xxhash64(key, F.rand(5)), 64 - RECORD_BITS)
    # Stored, since the random part that spreads repeated rows must be the same in all later passes.
    records = checkpointed(
        df.select(
            F.col(key).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
            place.cast("double").alias("place"), F.struct(*carry).alias("carried") if carry else F.lit(None).cast("int").alias("carried"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = ranges or max(shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = checkpointed(_positions(records, total, ranges, draws_per_range))
    dealt = _bucket(placed.withColumn("at", F.col("byte_at").cast("double")), _shard_cuts(placed, total, shards, slack), "at", "shard")
    firsts = dealt.groupBy("shard").agg(F.min("row_at").alias("first_row"))
    return dealt.join(F.broadcast(firsts), "shard").select(
        "id", "size", "text_crc32", *(["carried"] if carry else []), "shard", (F.col("row_at") - F.col("first_row")).alias("slot")
    )
