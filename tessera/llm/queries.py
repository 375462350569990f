"""Ready-made jobs over the tables ``documents``, ``embeddings`` and ``pages`` of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, centroids, html_text, mixing, packing, quality_rules, repeated_passages, secret_scan, sharding, simhash, source_audit, vector_search
from tessera.sources.tables import read_table

SHARDS = 8
SOURCE_WEIGHTS = [3, 1, 2]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, with a gapless slot in each."""
    dealt = sharding.shard_by_bytes(read_table(spark, folder, "documents"), "doc_id", "text", SHARDS)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), "doc_id", "text", tokenizer_file())
    return packed.withColumnRenamed("id", "doc_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source", SOURCE_WEIGHTS)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    linked = simhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", shingle=3, distance=2)
    return linked.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, by rules learned from ``labels``."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), "doc_id", "text", labels)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))
    listing = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == r.kind)).cast("long").alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, "html").withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = vector_search.nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without strings of 100 bytes that also start earlier."""
    left = repeated_passages.remove_repeats(read_table(spark, folder, "documents"), "doc_id", "text", length=100)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, and the text that they decode to, as hashes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), "text", ranks, "ids")
    hashed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(hashed, "ids", ranks, "decoded").select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set them apart."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"), "lang", "source", "text", least=10, top=10)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster after three rounds of k-means with 16 centroids."""
    clustered = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k=16, rounds=3)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


# ---- reference SQL (DuckDB dialect), over the tables as views ----

SOURCE_AUDIT_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+') AS terms
           FROM documents),
u AS (SELECT doc, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS total FROM u GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
g AS (SELECT DISTINCT lang, source FROM d),
n AS (SELECT lang, source, term, count(*) AS n FROM u GROUP BY ALL),
c AS (SELECT g.lang, g.source, term, total, coalesce(n, 0) AS n FROM g JOIN kept USING (lang) LEFT JOIN n USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER w + 2 * count(*) OVER w) AS p,
             1 + 1000000000::HUGEINT * (total + 2) // (sum(total) OVER w + 2 * count(*) OVER w) AS q
      FROM c WINDOW w AS (PARTITION BY lang, source)),
f AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p AS a JOIN p AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
          FROM g AS a JOIN g AS b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
          UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
