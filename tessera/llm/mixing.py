"""Mixtures of sources with target weights, by systematic sampling.

Every source gets a target in words.  Within a source each document has the same expected
number of copies, target over size.  The documents lie in order of size; their expected
copies are summed up from a random offset, and a document is taken once for each whole number
that the sum passes at it.  As neighbours are of near-equal size, the words taken from a source
differ from its target by little more than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import word_count
from tessera.session import checkpointed


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources by code point, null last, take the ``weights`` in turn.  Together they get ``share``
    of all words; no source gets more than ``most`` times its own, and the excess goes to the
    others by weight.  A source is full if the level (words per weight) left by the sources that
    fill up earlier reaches its own bound, so one pass over the sources in the order of those
    bounds finds the final level.  The table has a row per source, whatever the documents.
    """
    by_name, by_bound = Window.orderBy(F.col("source").isNull(), "source"), Window.orderBy("bound", "rank")
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    weighted = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int")))
    left_words = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighted.withColumn("bound", most * F.col("source_size") / F.col("weight")).withColumn("level", left_words / left_weight)
    final_level = F.min(F.when(F.col("level") < F.col("bound"), F.struct("bound", "rank", "level"))).over(everything)["level"]
    return levelled.withColumn("final", final_level).select(
        "source", "source_size", F.when(F.col("level") < F.col("bound"), F.col("final") * F.col("weight")).otherwise(most * F.col("source_size")).cast("double").alias("target")
    )


def _copies(rate: Column, before: Column, source: Column, seed: int) -> Column:
    """Whole numbers passed when the sum of expected copies goes from ``before`` to ``before + 1`` documents."""
    offset = F.shiftrightunsigned(F.xxhash64(source, F.lit(seed)), 11) / 2.0**53
    return F.floor((before + 1) * rate + offset) - F.floor(before * rate + offset)


def mix_sources(
    df: DataFrame, key: str, text: str, source: str, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17, carry: list[str] | None = None
) -> DataFrame:
    """How often each document of ``df`` enters the mixture.

    Sizes are words of the whole text; a null or blank text has none, and it may be taken
    without adding words.  A null source is a source of its own.  Repeated rows count as separate
    documents.  Equal ``seed`` and rows give an equal mixture.  An empty table gives an empty result.

    Returns id, source, size, source_size, target (words asked of its source), copies, and
    carried, the ``carry`` columns of ``df`` if there are any.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = df.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(key, text).alias("tie"), *carried)
    # Ranges of the order (source, size, tie): a large source is spread over many of them.  Stored, so that counts and ranks see the same ranges.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(rows.repartitionByRange(ranges, "source", "size", "tie").withColumn("range", F.spark_partition_id()))
    parts = ranged.groupBy("source", "range").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    parts = parts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(F.struct("source", "range").alias("part"), "ahead", "source_size", "target")
    line = Window.partitionBy("range", "source").orderBy("size", "tie")
    ranked = ranged.withColumn("rank", F.row_number().over(line) - 1).withColumn("part", F.struct("source", "range"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return ranked.join(parts, ranked["part"].eqNullSafe(parts["part"])).select(
        "id", "source", "size", "source_size", "target", _copies(rate, F.col("ahead") + F.col("rank"), F.col("source"), seed).alias("copies"), *(["carried"] if carry else [])
    )
