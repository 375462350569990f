"""Frequent itemsets, k-means with automatic k, topics, and one-pass sketches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.topics import fit_topics, text_shares
from tessera.session import checkpointed
from tessera.sources.files import latest_model_path, read_current, save_model, write_version


def itemset_counts(baskets: DataFrame, items: str, share: float = 0.1) -> tuple[DataFrame, int]:
    """(items, freq, size) of all itemsets in at least max(floor(share * n), 1) baskets (and more than one), and n.

    Items are de-duplicated per basket and null items dropped; empty baskets count in n.
    FP-growth runs distributed (parallel FP-trees per item group); n is one count.
    """
    tx = baskets.filter(F.col(items).isNotNull()).select(F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull()))).alias("items"))
    n = tx.count()
    min_count = max(math.floor(share * n), 1)
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket below
    # min_count keeps floating point from rounding the bound up by one.  The
    # estimator persists its input for its own passes.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / max(n, 1), minConfidence=1.0).fit(tx)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq"))
    return sets.filter((F.col("freq") >= min_count) & (F.col("freq") > 1)).withColumn("size", F.size("items").cast("int")), n


def frequent_itemsets(baskets: DataFrame, items: str, share: float = 0.1, top: int = 100) -> DataFrame:
    """The ``top`` frequent itemsets by frequency, then size, then items; rank, items, size, freq."""
    sets, _ = itemset_counts(baskets, items, share)
    order = [F.desc("freq"), F.asc("size"), F.asc("items")]
    best = sets.orderBy(*order).limit(top)
    # Numbering runs over the ``top`` kept rows only.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "items", "size", "freq")


def association_rules(baskets: DataFrame, items: str, share: float = 0.1) -> DataFrame:
    """Rules x -> y for every way to part a frequent itemset in two: freq, confidence and lift."""
    sets, n = itemset_counts(baskets, items, share)
    sets = checkpointed(sets)
    # Each number from 1 to 2^size - 2 names the items of x by its bits.
    parted = sets.where("size > 1").select("items", "freq", F.expr("explode(sequence(1L, shiftleft(1L, size) - 2)) AS part"))
    rules = parted.select(
        F.expr("filter(items, (v, i) -> shiftright(part, i) % 2 = 1)").alias("x"), F.expr("filter(items, (v, i) -> shiftright(part, i) % 2 = 0)").alias("y"), "freq"
    )
    of = lambda side: sets.select(F.col("items").alias(side), F.col("freq").alias(f"freq_{side}"))
    return rules.join(of("x"), "x").join(of("y"), "y").select(
        "x", "y", "freq", (F.col("freq") / F.col("freq_x")).alias("confidence"), (F.col("freq") / F.col("freq_x") * n / F.col("freq_y")).alias("lift")
    )


def item_suggestions(baskets: DataFrame, key: str, items: str, share: float = 0.1, parts: int = 32) -> DataFrame:
    """(key, product, confidence) of the items that a basket lacks and that baskets with some of its items often hold.

    A frequent set gives a rule for each of its items y: a basket with all the others has y with a confidence of
    freq(set) / freq(others); the largest one counts.  Baskets meet rules on the first item of the others, and each
    item's baskets are dealt to ``parts`` groups, as a frequent item is in many baskets.  ``key`` names a basket.
    """
    sets = checkpointed(itemset_counts(baskets, items, share)[0])
    rules = sets.where("size > 1").select("items", "freq", F.explode("items").alias("product")).withColumn("others", F.array_remove("items", F.col("product")))
    rules = rules.join(sets.select(F.col("items").alias("others"), F.col("freq").alias("freq_others")), "others")
    rules = rules.select(
        "others", "product", (F.col("freq") / F.col("freq_others")).alias("confidence"),
        F.col("others")[0].alias("item"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    held = baskets.select(key, F.array_distinct(items).alias("held"), F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"))
    found = held.withColumn("item", F.explode("held")).join(rules, ["item", "part"])
    found = found.where(~F.exists("held", lambda x: x.eqNullSafe(F.col("product"))) & (F.size(F.array_except("others", "held")) == 0))
    return found.groupBy(key, "product").agg(F.max("confidence").alias("confidence"))


def choose_k(points: DataFrame, features: str, n: int, share: float = 0.9) -> int:
    """k from the number of principal components whose cumulative explained
    variance first exceeds ``share`` (n when n < 10), clamped to [1, 10]."""
    if n < 10:
        k = n
    else:
        dims = len(points.first()[features])
        pca = PCA(k=dims, inputCol=features).fit(points)
        cum, k = 0.0, dims
        for i, v in enumerate(pca.explainedVariance.toArray()):
            cum += float(v)
            if cum > share:
                k = i + 1
                break
    k = min(k, n)
    if k < 1:
        k = min(n, 3)
    return min(k, 10)


def kmeans_labels(df: DataFrame, key: str, columns: list[str], k: int | None = None, seed: int = 5) -> DataFrame:
    """k-means on columns with null and NaN read as 0 (no scaling); rows labelled Cluster1..k.

    With ``k`` None it is chosen from the principal components' explained variance.
    """
    clean = df.select(key, *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in columns])
    points = VectorAssembler(inputCols=columns, outputCol="__features").transform(clean).select(key, "__features")
    n = points.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], f"{key} bigint, cluster string")
    if k is None or k < 1:
        k = choose_k(points, "__features", n)
    k = max(1, min(k, n, 10))
    # KMeans persists its input for its iterations.
    model = KMeans(featuresCol="__features", k=k, seed=seed, predictionCol="__c").fit(points)
    return model.transform(points).select(key, F.concat(F.lit("Cluster"), (F.col("__c") + 1).cast("string")).alias("cluster"))


def lda_topics(spark: SparkSession, docs: DataFrame, tokens: str, k: int = 20, terms: int = 10, seed: int = 123,
               model_path: str | None = None, vocab_size: int = 2**31 - 1) -> DataFrame:
    """Topics by EM latent Dirichlet allocation on term counts: topic, termIndices,
    termWeights, terms (those of the fitted vocabulary).  The
    vocabulary holds every term unless ``vocab_size`` asks for the most frequent only."""
    cv = CountVectorizer(inputCol=tokens, outputCol="__counts", vocabSize=vocab_size).fit(docs)
    vocabulary = cv.vocabulary
    counts = cv.transform(docs).select("__counts").persist()
    try:
        weights = fit_topics(counts, "__counts", len(vocabulary), k, seed)
    finally:
        counts.unpersist()
    if model_path:
        save_model(cv, f"{model_path}/vocabulary")
        rows = pa.table({"term_index": pa.array(range(len(vocabulary)), pa.int32()), "weights": pa.array(list(weights))})
        write_version(spark.createDataFrame(rows), f"{model_path}/topics")
    heaviest = np.argsort(-weights, axis=0, kind="stable")[:terms].T
    topics = [(i, at.tolist(), weights[at, i].tolist(), [vocabulary[t] for t in at]) for i, at in enumerate(heaviest)]
    return spark.createDataFrame(topics, "topic int, termIndices array<int>, termWeights array<double>, terms array<string>")


def topic_shares(spark: SparkSession, docs: DataFrame, keys: list[str], tokens: str, model_path: str) -> DataFrame:
    """(keys, topic, share) of each document by the topic model saved at ``model_path``, never refitted.

    A document's shares sum to 1; one without a term of the saved vocabulary belongs to all topics alike.
    """
    terms = CountVectorizerModel.load(latest_model_path(spark, f"{model_path}/vocabulary")).setInputCol(tokens).setOutputCol("__counts")
    saved = read_current(spark, f"{model_path}/topics").orderBy("term_index").toArrow()
    weights = np.stack(saved["weights"].to_numpy())
    shares = text_shares(terms.transform(docs), keys, "__counts", weights, "__shares")
    return shares.select(*keys, F.posexplode("__shares").alias("topic", "share"))


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimates of every column in one pass.

    Each non-null cell becomes (column, 64-bit hash of the value) and one sketch
    per column is built by a grouped aggregate, which keeps each aggregation
    buffer to a single sketch instead of one very wide row of all sketches.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h")) for c in columns
    ])).alias("s")).select("s.*").filter(F.col("h").isNotNull())
    est = cells.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(est, "column_name", "left").select("column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketch: each answer is a data value whose rank is within
    n / accuracy of the exact rank."""
    row = values.agg(F.percentile_approx(column, probabilities, accuracy).alias("q"))
    parts = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].cast("int").alias("length")) for i, p in enumerate(probabilities)]
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def frequent_items(baskets: DataFrame, items: str, share: float = 0.05) -> DataFrame:
    """Items in at least ``share`` of baskets with their basket counts, in one pass.

    Each basket contributes each distinct item once; counts combine map-side, so
    the shuffle carries one row per (partition, item) and a hot item is no hot
    spot.  The counts are exact, which is within any stated error bound.
    """
    tx = baskets.filter(F.col(items).isNotNull())
    n = tx.select(F.count("*")).scalar()
    counts = tx.select(F.explode(F.array_distinct(F.filter(items, lambda x: x.isNotNull()))).alias("product")).groupBy("product").agg(
        F.count("*").cast("double").alias("est_baskets")
    )
    return counts.filter(F.col("est_baskets") >= n * share)
