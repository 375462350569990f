"""Token pipelines: stop words, lemmas, n-grams, term and document frequencies.

Token lists stay arrays inside rows.  Stop-word removal is a hash-set test inside
``filter`` (the word list is a bounded, size-checked literal).  Dictionary lookups
(lemmas, lexicons) explode tokens with their positions, broadcast-join the
size-checked dictionary, and gather the tokens back per document in position
order; the gathering combines map-side, so only one row per document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


STOP_WORDS_MAX = 100_000


def word_list(df: DataFrame, column: str, max_rows: int = STOP_WORDS_MAX) -> list[str]:
    """Distinct lower-case words of a small word-list table, bounded by ``max_rows``."""
    words = df.select(F.lower(F.col(column)).alias("w")).where(F.col("w").isNotNull()).distinct().limit(max_rows + 1)
    out = [r["w"] for r in words.collect()]
    if len(out) > max_rows:
        raise ValueError(f"word list exceeds {max_rows} entries")
    return sorted(out)


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Tokens not in ``words`` (an IN list, evaluated as a hash set), order kept."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def explode_tokens(df: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """(keys..., pos, token) per token; a document with no token keeps one row with
    a null token so that it is not lost."""
    return df.select(*keys, F.posexplode_outer(tokens).alias("pos", "token"))


def lemma_table(lemmas: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    return lemmas.select(F.col(form).alias("__form"), F.col(lemma).alias("__lemma")).dropDuplicates(["__form"])


def lemmatize_exploded(tok: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace each token found as a form by its lemma; unknown tokens stay."""
    joined = tok.join(lemmas, tok["token"] == lemmas["__form"], "left")
    return joined.withColumn("token", F.coalesce(F.col("__lemma"), F.col("token"))).drop("__form", "__lemma")


def gather_tokens(tok: DataFrame, keys: list[str], value: str = "token", name: str = "tokens") -> DataFrame:
    """Tokens back into one array per document, in position order."""
    item = F.when(F.col(value).isNotNull(), F.struct(F.col("pos"), F.col(value).alias("v")))
    return tok.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"]).alias(name))


def lemmatize(df: DataFrame, keys: list[str], tokens: str, lemmas: DataFrame, name: str = "lemmas") -> DataFrame:
    """Each token of ``tokens`` replaced by its lemma; list length unchanged."""
    tok = lemmatize_exploded(explode_tokens(df, keys, tokens), lemmas)
    return gather_tokens(tok, keys, "token", name)


def term_frequency(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, tf) for every term of every document; combined map-side.

    ``explode_outer`` plus a null filter keeps Spark from inferring a size filter
    that would tokenise every text twice.
    """
    terms = df.select(key, F.explode_outer(tokens).alias("term")).filter(F.col("term").isNotNull())
    return terms.groupBy(key, "term").agg(F.count("*").alias("tf"))


def document_frequency(tf: DataFrame, key: str) -> DataFrame:
    """(term, df): documents holding the term, one per (document, term) row of ``tf``.

    Counting ``tf > 0`` keeps the term-frequency aggregate in the plan, so a job
    that also uses ``tf`` reuses its shuffle instead of tokenising again.
    """
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).cast("bigint").alias("df"))


def tf_idf(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """tf, df, idf = ln((m + 1) / (df + 1)) and tf x idf per (document, term).

    m is a scalar subquery; the df table is joined on the term (a shuffle join:
    the vocabulary grows with the data).
    """
    tf = term_frequency(df, key, tokens)
    dfreq = document_frequency(tf, key)
    m = df.select(F.count("*")).scalar()
    out = tf.join(dfreq, "term")
    idf = F.log((m + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return out.select(key, "term", "tf", "df", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))
