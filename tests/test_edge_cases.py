"""Inputs on which jobs must not stop or slip: constant columns, tiny tables, odd texts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import period_start
from tessera.functions.numbers import number_from_text
from tessera.functions.text import unaccent
from tessera.operators import columns, diagnostics, profile
from tessera.operators.facets import TextFacet
from tessera.operators.features import FeatureSpec, fit_preparation, slot_names
from tessera.operators.lexicon import label_by_mean
from tessera.operators.profile import value_kind
from tessera.operators.stats import pearson_matrix
from tessera.plans import recipe
from tessera.session import source_id


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    r = {(x.row_name, x.col_name): x.r for x in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert r["a", "b"] == 1.0 and math.isnan(r["a", "c"]) and math.isnan(r["c", "b"])


def test_category_with_one_value_gets_no_slot(spark):
    df = spark.createDataFrame([("x", "p", 1.0), ("x", "q", 2.0), ("x", "p", 3.0)], "one string, two string, n double")
    spec = FeatureSpec(numeric=["n"], categorical=["one", "two"], label="n")
    assert [s[0] for s in slot_names(fit_preparation(df, spec).transform(df), spec)] == ["two_p", "n"]


def test_metrics_of_tiny_and_constant_test_sets(spark):
    df = spark.createDataFrame([(1.0, 1.5), (1.0, 0.5)], "a double, f double")
    found = diagnostics.regression_metrics(df, "a", "f", 1).first()
    assert found.r2 is None and found.adj_r2 is None and found.mae == 0.5
    assert diagnostics.accuracy(df.limit(0), "a", "f").first().accuracy is None


def test_equal_scores_do_not_exceed_their_mean(spark):
    df = spark.range(10).select(F.lit(0.1).alias("score"))
    assert {r.label for r in label_by_mean(df).collect()} == {"Negative"}


def test_odd_texts(spark):
    row = spark.createDataFrame([("12\n", "ế Ạ", "Alpha")], "n string, accents string, name string")
    facet = TextFacet("name", "regex", "^ALPHA$", ignore_case=True)
    out = row.select(value_kind(F.col("n")), number_from_text(F.col("n")), unaccent(F.col("accents")), facet.condition(row)).first()
    assert tuple(out) == ("AlphaNumeric", None, "e A", True)


def test_periods_of_every_grain(spark):
    ts = F.lit("2024-05-17 13:45:59.5").cast("timestamp_ntz")
    found = {g: str(spark.range(1).select(period_start(ts, F.lit(g))).first()[0]) for g in ("second", "minute", "hour", "year")}
    assert found == {"second": "2024-05-17 13:45:59", "minute": "2024-05-17 13:45:00", "hour": "2024-05-17 13:00:00", "year": "2024-01-01 00:00:00"}
    with pytest.raises(Exception, match="unknown grain"):
        spark.range(1).select(period_start(ts, F.concat(F.lit("decade"), F.col("id").cast("string")))).collect()


def test_user_sql_reads_several_datasets_and_runs_no_commands(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW kept AS SELECT 1 AS id")
    left, right = spark.range(5).withColumn("code", F.lit("2024")), spark.range(3, 9)
    joined = recipe.sql_step(spark, left, "SELECT l.id FROM l JOIN r ON l.id = r.id WHERE code RLIKE '^[0-9]{4}$';", "l", {"r": right})
    assert [r.id for r in joined.orderBy("id").collect()] == [3, 4]
    both = recipe.sql_step(spark, left, "SELECT id FROM l INTERSECT SELECT id FROM r", "l", {"r": right})
    assert both.count() == 2
    ranked = recipe.sql_step(spark, left, "SELECT id, row_number() OVER (ORDER BY id DESC) AS n FROM {l}", "l")
    assert ranked.where("n = 1").first().id == 4
    for command in ("DROP VIEW kept", "CREATE TABLE t (a INT)", "SELECT nope FROM l"):
        with pytest.raises(ValueError):
            recipe.sql_step(spark, left, command, "l")
    assert spark.table("kept").count() == 1


def test_state_of_a_remote_folder_does_not_depend_on_the_working_directory(monkeypatch, tmp_path):
    before = source_id("hdfs://store/tables/")
    monkeypatch.chdir(tmp_path)
    assert source_id("hdfs://store/tables") == before


def test_times_that_the_session_zone_skips_stay_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-31 02:30:05.25' AS at UNION ALL SELECT TIMESTAMP_NTZ '2024-03-31 12:00:00'")
        parts = columns.split_datetime(df, "at").orderBy("at").collect()
        assert [(r.time_at, r.Hours_at, r.Minutes_at, r.Seconds_at) for r in parts] == [("2:30:5 AM", "2", "30", "5"), ("12:0:0 PM", "12", "0", "0")]
        assert tuple(profile.min_max(df, ["at"]).first())[3:] == ("2024-03-31 02:30:05.250000", "2024-03-31 12:00:00.000000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sql_steps_leave_texts_and_views_alone(spark):
    spark.range(7).createOrReplaceTempView("own")
    found = recipe.sql_step(spark, spark.range(2), "SELECT '{own}' AS text, count(*) AS n FROM own", "own").first()
    assert tuple(found) == ("{own}", 2) and spark.table("own").count() == 7
    spark.catalog.dropTempView("own")


def test_cardinality_without_categories_has_the_default(spark):
    assert [tuple(r) for r in profile.category_cardinality(spark.range(3), []).collect()] == [(None, None, 5)]
