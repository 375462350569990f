"""Saved vocabularies, topic models, classifiers and forests, and forecasts with a trend or by the best method."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_folder
from tessera.operators import forecast
from tessera.operators.features import complete_rows
from tessera.plans import forecasting, mining, modelling
from tessera.session import job_dir


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture
def odd_reviews(spark, tmp_path):
    """Folder of made-up reviews: a repeated id, texts without a word, nulls and copies of a text."""
    day = dt.datetime(2024, 5, 1)
    rows = [
        (1, "Good phones, good case", "Positive", day), (2, "the case", "Negative", day), (3, "", "Positive", day), (4, None, "Positive", day),
        (5, "good phone", None, day), (6, "good phone", "other", day), (7, "bad case", " NEGATIVE ", day), (7, "good phone", "negative", day),
        (8, "good phone", "positive", day.replace(year=2025)), (9, "12 !?", "Negative", day.replace(year=2025)),
    ]
    tables = {
        "reviews": (rows, "review_id bigint, review_text string, sentiment string, created_at timestamp_ntz"),
        "stop_words": ([("the",)], "word string"),
        "lemma_forms": ([("phones", "phone")], "form string, lemma string"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_monthly_topics_sum_to_the_reviews(spark, folder):
    months = defaultdict(list)
    for r in mining.monthly_topics(spark, folder).collect():
        months[r.month, r.reviews].append((r.topic, r.weight))
    assert len({month for month, _ in months}) == len(months) > 1
    for (_, reviews), weights in months.items():
        assert sorted(t for t, _ in weights) == list(range(20)) and abs(sum(w for _, w in weights) - reviews) < 1e-6 * reviews


def test_missing_fuel_types_are_filled_where_all_predictors_are_known(spark, folder, tmp_path):
    vehicles = spark.read.parquet(f"{folder}/vehicles.parquet")
    out = {r.vehicle_id: r for r in modelling.filled_fuel_types(spark, folder).collect()}
    ready = {r.vehicle_id for r in complete_rows(vehicles, [*modelling.CLASS_NUMERIC, "origin", "transmission"]).where("fuel_type is null").collect()}
    known = {r.vehicle_id: r.fuel_type for r in vehicles.collect()}
    assert set(out) == set(known) and {i for i, r in out.items() if r.filled} == ready
    assert all(r.fuel_type == known[i] for i, r in out.items() if not r.filled) and {out[i].fuel_type for i in ready} <= set(known.values()) - {None}
    with pytest.raises(ValueError, match="no saved pipeline"):
        modelling.filled_fuel_types(spark, folder, str(tmp_path))


def test_forest_rules_lead_to_the_predictions(spark, folder):
    nodes = {(r.tree, r.node): r for r in modelling.forest_model_rules(spark, folder).collect()}
    rows = complete_rows(spark.read.parquet(f"{folder}/vehicles.parquet"), modelling.MPG_SPEC.columns)
    model = modelling.models.load(spark, job_dir(spark, "models/forest", folder) + "/pipeline")
    scored, reached = model.transform(rows).collect(), defaultdict(int)
    names = [n for n, _, _ in modelling.slot_names(model.transform(rows.limit(0)), modelling.MPG_SPEC)]
    for r in scored:
        values, leaves = dict(zip(names, r.features.toArray(), strict=True)), []
        for tree in range(10):
            at = 0
            while True:
                node = nodes[tree, at]
                reached[tree, at] += 1
                if node.slot is None:
                    break
                at = node.left if values[node.slot] <= node.threshold else node.right
            leaves.append(node.prediction)
        assert abs(np.mean(leaves) - r.Prediction_forest) < 1e-9
    assert {k: n.rows for k, n in nodes.items() if n.rows} == reached and nodes[0, 0].rule == ""


def test_category_analysis_covers_every_feature(spark, folder):
    out = {r.feature: r for r in modelling.category_analysis_report(spark, folder).collect()}
    assert set(out) == {*modelling.CLASS_NUMERIC, "origin", "transmission"} and abs(sum(r.importance for r in out.values()) - 1) < 1e-9
    assert all((r.statistic is None) == (r.kind == "numeric") for r in out.values())


def series(spark, values, name="s"):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(name, "day", day + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "series_name string, grain string, bucket timestamp_ntz, y double")


def test_trend_regression_finds_a_simulated_slope(spark):
    draw, y = np.random.default_rng(3), [10.0]
    for t in range(2, 4001):
        y.append(5 + 0.3 * t + 0.5 * y[-1] + draw.normal())
    c, sse, n = forecast.trend_regression(np.array(y[:3000]), 1, True)
    assert abs(c[1] - 0.3) < 0.02 and abs(c[2] - 0.5) < 0.04 and abs(sse / n - 1) < 0.1
    hits = []
    for start in range(0, 3900, 100):
        out = forecast.trend_arima(series(spark, y[start:start + 88])).orderBy("step").collect() if start % 1300 == 0 else []
        hits += [r.lower <= v <= r.upper for r, v in zip(out, y[start + 88:start + 100], strict=False)]
    assert np.mean(hits) > 0.8
    line = forecast.trend_arima(series(spark, [3, 5, 7, 9, 11])).orderBy("step").collect()
    assert np.allclose([r.forecast for r in line], 13 + 2 * np.arange(12)) and line[0].coefficients[2] == 0


def test_trend_forecasts_cover_all_series(spark, folder):
    out = forecasting.forecast_with_trend(spark, folder)
    assert out.groupBy("series_name", "grain").count().where("count != 12").count() == 0 and out.where("lower > forecast or upper < forecast or forecast is null").count() == 0


def test_held_out_values_only_change_the_errors(spark, folder):
    out = forecasting.forecast_by_best_method(spark, folder).groupBy("series_name").agg(F.count("*").alias("n"), F.count_if("chosen").alias("chosen"), F.min("rmse").alias("least"), F.min(F.when(F.col("chosen"), F.col("rmse"))).alias("own"))
    assert out.where("n != 4 or chosen != 1 or least != own").count() == 0 and out.count() > 0
    wave = [20 + 10 * np.sin(i / 7 * 2 * np.pi) + i for i in range(60)]
    errors = {r.method: r for r in forecast.compare_methods(series(spark, wave)).collect()}
    moved = {r.method: r for r in forecast.compare_methods(series(spark, wave[:48] + [v + 1000 for v in wave[48:]])).collect()}
    assert abs(errors["last_value"].rmse - np.sqrt(np.mean((np.array(wave[48:]) - wave[47]) ** 2))) < 1e-9
    # Errors e and e - 1000 of the same forecasts: their mean squares differ by 1000^2 - 2000 * mean(e).
    for method, r in moved.items():
        assert abs(r.rmse - 1000) <= errors[method].rmse + 1e-6
    assert not errors["last_value"].chosen
    assert forecast.compare_methods(series(spark, wave[:12])).count() == 0


def test_few_bytes_of_series_are_fitted_by_many_tasks(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    series = spark.createDataFrame([(f"s{k}", "day", day, float(k + i % 3)) for k in range(40) for i, day in enumerate(days)], "series_name string, grain string, bucket timestamp_ntz, y double")
    found = forecast.auto_arima(series, 2).select("series_name", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(found) == 40 and len({r.task for r in found}) >= 8
