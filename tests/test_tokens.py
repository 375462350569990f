"""Tokens of made-up texts: which characters they keep, and what finding them costs."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens, word_tokens


def test_tokens_keep_ascii_letters_only(spark):
    odd = "".join(map(chr, range(1, 0x250))) + " \u212a\u0130 Straße_1 a\u00a0b 漢字x🙂y  z"
    found = spark.createDataFrame([(odd,)], "t string").select(word_tokens(F.col("t")), letter_tokens(F.col("t"))).first()
    ascii_only = lambda text, more: "".join(c if c.isascii() and (c.isalnum() or c in more) else "|" for c in text)
    lower = spark.createDataFrame([(odd,)], "t string").select(F.lower("t")).first()[0]
    assert found[0] == [w for w in ascii_only(lower, "_").split("|") if w]
    assert found[1] == [w for w in "".join(c for c in odd if c == " " or c.isascii() and c.isalpha()).lower().split(" ") if w]


@pytest.mark.parametrize("tokens", [word_tokens, letter_tokens])
def test_tokens_cost_little_more_than_a_split_at_blanks(spark, tokens):
    texts = spark.range(0, 40_000, numPartitions=4).select(F.repeat(F.concat(F.lit("Some words, "), "id", F.lit(" & more. ")), 20).alias("t")).persist()
    took = []
    for found in (F.split("t", " "), tokens(F.col("t"))):
        for _ in range(2):
            start = time.perf_counter()
            texts.select(found).write.format("noop").mode("overwrite").save()
        took.append(time.perf_counter() - start)
    texts.unpersist()
    assert took[1] < 5 * took[0] + 0.5
