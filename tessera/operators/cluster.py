"""Value clustering of spelling variants.

Key collision (fingerprint, character n-grams) is a grouped aggregate over the
distinct values.  Edit-distance clustering finds every pair within distance k
through shared deletion variants (symmetric-delete blocking), so no pair is
missed and no cross join of all values is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import deletion_variants, fingerprint, ngram_fingerprint


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their row counts (combined map-side)."""
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))


def key_collision(df: DataFrame, column: str, key: Column, key_name: str) -> DataFrame:
    """Clusters of values sharing ``key`` (an expression of F.col('value')).

    One row per key with at least two distinct values: key, sorted values, rows,
    recommended = the value with most rows, ties to the smallest by code point.
    """
    vc = value_counts(df, column).withColumn(key_name, key)
    return (
        vc.groupBy(key_name)
        .agg(
            F.array_sort(F.collect_list("value")).alias("values"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("recommended"),
            F.count("*").alias("__distinct"),
        )
        .filter(F.col("__distinct") >= 2)
        .drop("__distinct")
    )


def cluster_fingerprint(df: DataFrame, column: str) -> DataFrame:
    return key_collision(df, column, fingerprint(F.col("value")), "fingerprint")


def cluster_ngram(df: DataFrame, column: str, n: int = 2) -> DataFrame:
    return key_collision(df, column, ngram_fingerprint(F.col("value"), n), "ngram_key")


def cluster_map(clusters: DataFrame) -> DataFrame:
    """(value, recommended) for every member of every cluster."""
    return clusters.select(F.explode("values").alias("value"), "recommended")


def cluster_levenshtein(df: DataFrame, column: str, max_distance: int = 2) -> DataFrame:
    """For each value a, the closest more frequent value b with d(a, b) <= k.

    Candidates come from an equi-join on deletion variants (each value's strings
    with up to k characters deleted): two values within distance k always share
    one, so the candidate set is complete.  Candidates are checked with Spark's
    bounded ``levenshtein``.  Choice: smallest distance, then most rows, then
    smallest text.
    """
    vc = value_counts(df, column)
    variants = vc.select("value", "n", F.explode(deletion_variants(F.col("value"), max_distance)).alias("variant"))
    a = variants.select(F.col("value").alias("a"), F.col("n").alias("na"), F.col("variant"))
    b = variants.select(F.col("value").alias("b"), F.col("n").alias("nb"), F.col("variant"))
    pairs = (
        a.join(b, "variant")
        .filter((F.col("nb") > F.col("na")) & (F.abs(F.char_length("a") - F.char_length("b")) <= max_distance))
        .select("a", "na", "b", "nb")
        .distinct()
    )
    scored = pairs.withColumn("distance", F.levenshtein("a", "b", max_distance)).filter(F.col("distance") >= 0)
    return scored.groupBy("a").agg(
        F.first("na").alias("rows"),
        F.min_by(F.struct("b", "distance"), F.struct(F.col("distance"), -F.col("nb"), F.col("b"))).alias("best"),
    ).select(F.col("a").alias("value"), F.col("rows").cast("bigint").alias("rows"), F.col("best.b").alias("recommended"),
             F.col("best.distance").cast("int").alias("distance"))


def duplicate_groups(df: DataFrame, key: str, parts: list[Column]) -> DataFrame:
    """Classes of rows equal on ``parts`` (null equal to null).

    group_key = the smallest ``key`` in the class, group_size = its rows.  The
    class summary is a grouped aggregate (combined map-side, so a huge class is no
    hot spot) joined back on a SHA-256 of the parts (JSON keeps null apart from 'null').
    """
    sig = F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)
    rows = df.select(F.col(key), sig.alias("__class"))
    groups = rows.groupBy("__class").agg(F.min(key).alias("group_key"), F.count("*").alias("group_size"))
    return rows.join(groups, "__class").select(key, "group_key", F.col("group_size").cast("bigint").alias("group_size"))


def merge_duplicates(df: DataFrame, key: str, parts: list[Column], newest: str) -> DataFrame:
    """One record per class of rows equal on ``parts``: master_key (the smallest ``key``), merged_rows, and every other column.

    A column takes its value from the class's newest row, by ``newest`` and then the smaller key, that
    has more than white space in it.  Everything is one aggregate, combined before the shuffle.
    """
    age = F.struct(F.col(newest), -F.col(key))

    def latest(name: str) -> Column:
        known = F.col(name).cast("string").rlike(r"(?U)\S")
        return F.max_by(F.when(known, F.col(name)), F.when(known, age)).alias(name)

    classes = df.withColumn("__class", F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)).groupBy("__class")
    return classes.agg(F.min(key).alias("master_key"), F.count("*").alias("merged_rows"), *(latest(c) for c in df.columns if c != key)).drop("__class")
