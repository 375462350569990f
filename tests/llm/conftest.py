"""Small documents for the tests; all texts and credentials in these tests are made up."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone the of and light paper green window table over under seven small music winter garden letter north cloud".split()
SCHEMA = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="session")
def rows():
    """Normal texts, copies, a very long one, repeated rows, null and blank texts, null ids, and columns with the names of results."""
    pick = random.Random(4)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 300))) for _ in range(60)]
    texts += [texts[0]] * 25 + [" ".join(pick.choices(WORDS, k=9000)), "", " \n\t ", None, "one", "Ünïcode ☃ text"]
    out = [(i, t, ("a", "b", None)[i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id", "a", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
