"""Text jobs over review texts: tokens, stop words, stems, lemmas, n-grams, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.stemmer import porter_stem
from tessera.functions.text import word_ngrams, word_tokens
from tessera.operators import text as textops
from tessera.sources.tables import read_table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews").filter(F.col("review_text").isNotNull()).select("review_id", "review_text")


def _stop_words(spark: SparkSession, folder: str) -> list[str]:
    return textops.word_list(read_table(spark, folder, "stop_words"), "word")


def review_words(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, words): word tokens of each review without stop words."""
    stop = _stop_words(spark, folder)
    return _reviews(spark, folder).select("review_id", textops.remove_words(word_tokens(F.col("review_text")), stop).alias("words"))


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of each review."""
    return _reviews(spark, folder).select("review_id", word_tokens(F.col("review_text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Review tokens without stop words."""
    return review_words(spark, folder)


def stem_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stems of the stop-word-free review tokens."""
    return review_words(spark, folder).select("review_id", porter_stem(F.col("words")).alias("stems"))


def lemmatize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-word-free review tokens replaced by their dictionary lemmas."""
    lemmas = textops.lemma_table(read_table(spark, folder, "lemma_forms"))
    return textops.lemmatize(review_words(spark, folder), ["review_id"], "words", lemmas, "lemmas")


def review_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word bigrams of the stop-word-free review tokens."""
    return review_words(spark, folder).select("review_id", word_ngrams(F.col("words"), 2).alias("bigrams"))


def review_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term in each review."""
    return textops.term_frequency(review_words(spark, folder), "review_id", "words")


def review_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews containing each term."""
    return textops.document_frequency(review_term_frequency(spark, folder), "review_id")


def review_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Term count times smoothed inverse document frequency per review and term."""
    return textops.tf_idf(review_words(spark, folder), "review_id", "words")


# ---- reference SQL (DuckDB dialect) for the jobs above, over the tables as views ----

_REVIEW_WORDS_CTE = """
WITH r AS (SELECT review_id, list_filter(regexp_split_to_array(lower(review_text), '[^a-z0-9_]+'), lambda t: t <> '') AS tokens
           FROM reviews WHERE review_text IS NOT NULL),
u AS (SELECT review_id, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos FROM r),
k AS (SELECT * FROM u WHERE t NOT IN (SELECT lower(word) FROM stop_words)),
w AS (SELECT r.review_id, coalesce(list(k.t ORDER BY k.pos) FILTER (WHERE k.t IS NOT NULL), []) AS words
      FROM r LEFT JOIN k USING (review_id) GROUP BY r.review_id)
"""

REVIEW_TOKENS_SQL = _REVIEW_WORDS_CTE + "SELECT review_id, tokens FROM r"

REVIEW_WORDS_SQL = _REVIEW_WORDS_CTE + "SELECT review_id, words FROM w"

REVIEW_BIGRAMS_SQL = _REVIEW_WORDS_CTE + """
SELECT review_id, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) AS bigrams FROM w
"""

REVIEW_LEMMAS_SQL = _REVIEW_WORDS_CTE + """
, l AS (SELECT k.review_id, k.pos, coalesce(f.lemma, k.t) AS t FROM k LEFT JOIN lemma_forms f ON k.t = f.form)
SELECT r.review_id, coalesce(list(l.t ORDER BY l.pos) FILTER (WHERE l.t IS NOT NULL), []) AS lemmas
FROM r LEFT JOIN l USING (review_id) GROUP BY r.review_id
"""

REVIEW_TERM_FREQUENCY_SQL = _REVIEW_WORDS_CTE + "SELECT review_id, t AS term, count(*)::BIGINT AS tf FROM k GROUP BY ALL"

REVIEW_DOCUMENT_FREQUENCY_SQL = _REVIEW_WORDS_CTE + "SELECT t AS term, count(DISTINCT review_id)::BIGINT AS df FROM k GROUP BY t"

REVIEW_TF_IDF_SQL = _REVIEW_WORDS_CTE + """
, tf AS (SELECT review_id, t AS term, count(*)::BIGINT AS tf FROM k GROUP BY ALL),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
m AS (SELECT count(*) AS m FROM r)
SELECT review_id, term, tf, df, ln((m + 1.0) / (df + 1.0)) AS idf, tf * ln((m + 1.0) / (df + 1.0)) AS tfidf
FROM tf JOIN df USING (term), m
"""
