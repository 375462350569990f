"""Pattern, clustering, topic and sketch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators import mining
from tessera.operators.text import remove_words, word_list
from tessera.session import job_dir
from tessera.sources.files import read_current
from tessera.sources.tables import read_table

MESSAGE_COLUMNS = ["message_id", "conversation_id", "sent_at", "received_at", "sender_role", "channel", "body"]


def basket_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets in at least 10% of baskets, top 100."""
    return mining.frequent_itemsets(read_table(spark, folder, "baskets"), "products", 0.1, 100)


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between product sets that at least 10% of baskets share."""
    return mining.association_rules(read_table(spark, folder, "baskets"), "products", 0.1)


def basket_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Products that each basket lacks and that are often bought with what it holds."""
    return mining.item_suggestions(read_table(spark, folder, "baskets"), "basket_id", "products", 0.1)


def point_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means of the f1..f6 matrix with k chosen by explained variance."""
    df = read_table(spark, folder, "cluster_points")
    return mining.kmeans_labels(df, "point_id", ["f1", "f2", "f3", "f4", "f5", "f6"], None, seed=5)


def _review_words(spark: SparkSession, folder: str) -> DataFrame:
    stop = word_list(read_table(spark, folder, "stop_words"), "word")
    docs = read_table(spark, folder, "reviews").filter(F.col("review_text").isNotNull())
    return docs.select("created_at", remove_words(word_tokens(F.col("review_text")), stop).alias("tokens"))


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """20 EM-LDA topics of the reviews, 10 terms each; vocabulary and model saved."""
    return mining.lda_topics(spark, _review_words(spark, folder).select("tokens"), "tokens", 20, 10, 123, model_path=job_dir(spark, "models/lda", folder))


def monthly_topics(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's reviews is about each topic of the saved topic model, which is trained only if there is none."""
    root = job_dir(spark, "models/lda", folder)
    if read_current(spark, f"{root}/topics") is None:
        review_topics(spark, folder)
    texts = _review_words(spark, folder).where(F.size("tokens") > 0).select(F.trunc(F.to_date("created_at"), "month").alias("month"), "tokens")
    shares = mining.topic_shares(spark, texts, ["month"], "tokens", root)
    return shares.groupBy("month", F.col("topic").cast("int").alias("topic")).agg(F.count("*").alias("reviews"), F.sum("share").alias("weight"))


def message_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every message column (1% relative standard error)."""
    return mining.approx_distinct(read_table(spark, folder, "messages"), MESSAGE_COLUMNS, 0.01)


def body_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of body length from a quantile sketch."""
    msgs = read_table(spark, folder, "messages").filter(F.col("body").isNotNull()).select(F.char_length("body").alias("len"))
    return mining.approx_quantiles(msgs, "len", [0.5, 0.9, 0.99], 10_000)


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products in at least 5% of baskets."""
    return mining.frequent_items(read_table(spark, folder, "baskets"), "products", 0.05)
