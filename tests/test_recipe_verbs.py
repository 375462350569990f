"""Each column and row verb of a recipe on a few rows."""

from __future__ import annotations

import pytest

from tessera.plans.recipe import replay

ROWS = [(1, "b-12", 2.0), (2, None, float("nan")), (3, "", 1.0), (4, "777", None), (5, "word", 3.0)]

CASES = [
    ({"verb": "select", "columns": ["x", "id"]}, [(2.0, 1), (1.0, 3), (3.0, 5)]),
    ({"verb": "drop", "columns": ["x"]}, [(1, "b-12"), (3, ""), (5, "word")]),
    ({"verb": "left", "column": "t", "n": 2}, [(1, "b-", 2.0), (3, "", 1.0), (5, "wo", 3.0)]),
    ({"verb": "replace", "column": "t", "pattern": "[a-z]+", "replacement": "_"}, [(1, "_-12", 2.0), (3, "", 1.0), (5, "_", 3.0)]),
    ({"verb": "sort", "order": [["x", "desc"]]}, [(5, "word", 3.0), (1, "b-12", 2.0), (3, "", 1.0)]),
]


@pytest.mark.parametrize("step,want", CASES, ids=[step["verb"] for step, _ in CASES])
def test_verb(spark, step, want):
    df = spark.createDataFrame([r for r in ROWS if r[0] % 2], "id int, t string, x double")
    assert [tuple(r) for r in replay(df, [step]).collect()] == want


def test_sort_puts_unknown_numbers_last(spark):
    df = spark.createDataFrame(ROWS, "id int, t string, x double")
    for direction, known in (("asc", [3, 1, 5]), ("desc", [5, 1, 3])):
        ids = [r["id"] for r in replay(df, [{"verb": "sort", "order": [["x", direction], ["id", "asc"]]}]).collect()]
        assert ids == known + [2, 4]


@pytest.mark.parametrize("kinds,ids", [(["Null/Invalid"], {2}), (["Numbers"], {4}), (["String"], {5}), (["AlphaNumeric"], {1}), (["Null/Invalid", "Numbers"], {2, 4})])
def test_kind_facet_keeps_values_of_its_kinds(spark, kinds, ids):
    df = spark.createDataFrame([r for r in ROWS if r[1] != ""], "id int, t string, x double")
    assert {r["id"] for r in replay(df, [{"verb": "filter", "facets": [{"type": "kind", "column": "t", "kinds": kinds}]}]).collect()} == ids


@pytest.mark.parametrize("params,want", [({}, [None] * 5), ({"empty_text": True}, [""] * 5), ({"empty_text": True, "keep_null": True}, ["", None, "", "", ""])])
def test_blank_column(spark, params, want):
    df = spark.createDataFrame(ROWS, "id int, t string, x double")
    assert [r["t"] for r in replay(df, [{"verb": "blank", "column": "t", **params}]).collect()] == want
