"""Lexicon sentiment: hits of positive and negative words per document.

Tokens are exploded with their positions and broadcast-joined (size-checked) to
the lemma and lexicon tables; counts are then summed per document, so the
shuffle carries one partially aggregated row per document, never the tokens.
Counts add up across documents, which lets a conversation be scored from its
messages' counts without ever building the conversation's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens
from tessera.operators.text import (
    explode_tokens,
    gather_tokens,
    lemma_table,
    lemmatize_exploded,
    remove_words,
)
from tessera.session import checkpointed

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"


def lexicon_table(lexicon: DataFrame, word: str = "word", polarity: str = "polarity") -> DataFrame:
    """One row per exact word: 'positive' if any list has it as positive, else 'negative'."""
    lex = lexicon.groupBy(F.col(word).alias("__word")).agg(
        F.when(F.max((F.lower(F.trim(polarity)) == "positive").cast("int")) == 1, "positive").otherwise("negative").alias("__polarity")
    )
    return lex


def processed_tokens(text: Column, stop_words: list[str]) -> Column:
    """Letters-only tokens without stop words (lemmas are applied by join)."""
    return remove_words(letter_tokens(text), stop_words)


def tagged_exploded(df: DataFrame, keys: list[str], text: str, stop_words: list[str], lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(keys..., pos, token, __polarity) with lemmas applied; null polarity = no hit."""
    tok = explode_tokens(df.select(*keys, processed_tokens(F.col(text), stop_words).alias("__tokens")), keys, "__tokens")
    tok = lemmatize_exploded(tok, lemmas)
    return tok.join(lexicon, tok["token"] == lexicon["__word"], "left").drop("__word")


def lexicon_counts(df: DataFrame, keys: list[str], text: str, stop_words: list[str], lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(keys..., pos, neg, total) per document."""
    tok = tagged_exploded(df, keys, text, stop_words, lemmas, lexicon)
    return tok.groupBy(*keys).agg(
        F.count_if(F.col("__polarity") == "positive").cast("long").alias("pos"),
        F.count_if(F.col("__polarity") == "negative").cast("long").alias("neg"),
        F.count("token").alias("total"),
    )


def tagged_tokens(df: DataFrame, keys: list[str], text: str, stop_words: list[str], lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Processed tokens per document with hits written token[polarity], order kept."""
    tok = tagged_exploded(df, keys, text, stop_words, lemmas, lexicon)
    tok = tok.withColumn("tag", F.when(F.col("__polarity").isNotNull(), F.concat("token", F.lit("["), "__polarity", F.lit("]"))).otherwise(F.col("token")))
    return gather_tokens(tok, keys, "tag", "tagged")


def score(pos: Column, neg: Column, total: Column) -> Column:
    """round((pos - neg) / total, 4), half up; 0.0 without tokens or without hits."""
    return F.when((total == 0) | ((pos + neg) == 0), F.lit(0.0)).otherwise(F.round((pos - neg).cast("double") / total, 4))


def label_by_mean(df: DataFrame, score_col: str = "score", name: str = "label", among: Column | None = None) -> DataFrame:
    """'Positive' when the score exceeds the mean score (of rows matching ``among``), else 'Negative'.

    The scores (one row per document) are checkpointed to the shared folder first,
    so the mean - a scalar subquery, one distributed aggregate - and the labels
    read them instead of scoring every text twice.
    """
    df = checkpointed(df)
    base = df if among is None else df.filter(among)
    # Averaged as decimals: equal scores are then equal to their mean.
    mean = base.select(F.avg(F.col(score_col).cast("decimal(38,18)")).cast("double")).scalar()
    return df.withColumn(name, F.when(F.col(score_col) > mean, POSITIVE).otherwise(NEGATIVE))


def label_with_neutral(df: DataFrame, score_col: str = "score", name: str = "label") -> DataFrame:
    """Documents without any hit are 'Neutral'; the rest are labelled against their own mean."""
    hit = (F.col("pos") + F.col("neg")) > 0
    labelled = label_by_mean(df, score_col, "__lab", among=hit)
    return labelled.withColumn(name, F.when(hit, F.col("__lab")).otherwise(NEUTRAL)).drop("__lab")


def scored_documents(df: DataFrame, keys: list[str], text: str, stop_words: list[str], lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    counts = lexicon_counts(df, keys, text, stop_words, lemmas, lexicon)
    return counts.withColumn("score", score(F.col("pos"), F.col("neg"), F.col("total")))


def prepared_dictionaries(lemma_forms: DataFrame, lexicon_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lemma and lexicon tables."""
    return lemma_table(lemma_forms), lexicon_table(lexicon_words)
