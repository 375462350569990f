"""From raw documents to packed training sequences, in five stages.

Each stage works on all that its predecessor kept, written as Parquet and read again.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, packing, quality_rules, secret_scan, simhash
from tessera.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from tessera.llm.rows import repeat_rows, row_id
from tessera.session import job_dir
from tessera.sources.files import committed_versions, read_current, remove_own, write_version
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    return quality_rules.judge_quality(docs, "doc_id", "text", labels).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    rows = docs.select(row_id(docs, "doc_id").alias("id"), "text")
    linked = simhash.near_duplicates(rows, "id", "text", shingle=3, distance=2)
    return repeat_rows(docs, "doc_id", linked.select(F.col("component_id").alias("id"), F.lit(1).alias("copies")).distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars``, if there is such a column, counted anew."""
    masked = secret_scan.mask_secrets(docs, "text")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture takes them."""
    rows = docs.select(row_id(docs, "doc_id").alias("id"), "text", "source")
    mixed = mixing.mix_sources(rows, "id", "text", "source", SOURCE_WEIGHTS)
    return repeat_rows(docs, "doc_id", mixed.groupBy("id").agg(F.sum("copies").alias("copies")).where("copies > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("secrets", mask_secrets), ("mixture", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored in the shared work folder.

    A result goes once the next stage has read it.  A run with the name of an earlier ``job`` over the
    same folder goes on after that job's last finished stage; one without a name starts anew.
    """
    work = f"{job_dir(spark, 'corpus', folder)}/{job or uuid.uuid4().hex}"
    docs, own = read_table(spark, folder, "documents"), None
    finished = [number for number in range(len(STAGES)) if committed_versions(spark, f"{work}/{number}")]
    if finished:
        docs = read_current(spark, f"{work}/{finished[-1]}")
    for number in range(finished[-1] + 1 if finished else 0, len(STAGES)):
        written = write_version(STAGES[number][1](spark, docs, folder), f"{work}/{number}")
        docs = spark.read.parquet(written)
        if own:
            remove_own(spark, own)
        own = written
    return docs
