"""Model, text-model, forecasting and mining jobs checked by their stated laws."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from support import assert_same_rows, data_folder, duck
from tessera.operators import models
from tessera.operators.features import complete_rows
from tessera.operators.forecast import _Arma, choose_order
from tessera.operators.mining import association_rules
from tessera.plans import forecasting, mining, modelling
from tessera.session import job_dir
from tessera.sources.files import read_current


def _folder():
    return data_folder("sf0.01")


def test_linear_regression_laws_and_saved_model(spark):
    folder = _folder()
    table = {r["Column_Name"]: r for r in modelling.linear_regression_train(spark, folder).collect()}
    assert "intercept" in table and "fuel_type_petrol" in table
    for r in table.values():
        assert math.isclose(r["T_value"] * r["std_Error"], r["coefficient"], rel_tol=1e-6, abs_tol=1e-9)
        assert r["significance"] in {"***", "**", "*", ".", "-"}
    root = job_dir(spark, "models/linear", folder)
    model = models.load(spark, f"{root}/pipeline")
    df = complete_rows(spark.read.parquet(f"{folder}/vehicles.parquet"), modelling.MPG_SPEC.columns)
    split = read_current(spark, f"{root}/split")
    train = model.transform(df).join(split.filter(F.col("split") == "train"), "vehicle_id")
    resid = train.agg(F.sum(F.col("mpg") - F.col("Prediction_linear")), F.count("*")).first()
    assert abs(resid[0]) / resid[1] < 1e-6
    metrics = read_current(spark, f"{root}/test_metrics").first()
    assert metrics["n"] > 0 and metrics["rmse"] >= 0
    assert read_current(spark, f"{root}/equation").first()["equation"].startswith("mpg = ")


def test_relationship_transforms_feed_the_regression(spark):
    table = {r["Column_Name"]: r for r in modelling.nonlinear_regression_train(spark, _folder()).collect()}
    plain = {r["Column_Name"]: r for r in modelling.linear_regression_train(spark, _folder()).collect()}
    assert set(table) == set(plain)
    assert table["weight"]["coefficient"] != plain["weight"]["coefficient"]
    for r in table.values():
        assert math.isclose(r["T_value"] * r["std_Error"], r["coefficient"], rel_tol=1e-6, abs_tol=1e-9)


def test_ridge_shrinks_scaled_coefficients(spark):
    folder = _folder()
    ols = {r["Column_Name"]: r["coefficient"] for r in modelling.linear_regression_train(spark, folder).collect()}
    ridge = {r["Column_Name"]: r["coefficient"] for r in modelling.ridge_regression_train(spark, folder).collect()}
    lasso = {r["Column_Name"]: r["coefficient"] for r in modelling.lasso_regression_train(spark, folder).collect()}
    assert set(ols) == set(ridge) == set(lasso)
    df = complete_rows(spark.read.parquet(f"{folder}/vehicles.parquet"), modelling.MPG_SPEC.columns)
    sds = df.agg(*[F.stddev(c).alias(c) for c in modelling.NUMERIC]).first().asDict()
    scaled = lambda coefs: sum((coefs[c] * sds[c]) ** 2 for c in modelling.NUMERIC)
    assert scaled(ridge) <= scaled(ols)


def test_tree_models_importances_and_quality(spark):
    folder = _folder()
    for job, name in [(modelling.forest_regression_train, "forest"), (modelling.gbt_regression_train, "gbt")]:
        imp = job(spark, folder).collect()
        assert all(r["importance"] >= 0 for r in imp) and math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
        assert read_current(spark, f"{job_dir(spark, f'models/{name}', folder)}/test_metrics").first()["r2"] >= 0.7
    assert job_dir(spark, "models/forest", folder) != job_dir(spark, "models/gbt", folder)


def _accuracy_vs_majority(df, label="label", prediction="prediction"):
    n = df.count()
    acc = df.filter(F.col(label) == F.col(prediction)).count() / n
    majority = df.groupBy(label).count().agg(F.max("count")).first()[0] / n
    return acc, majority


def test_classifiers_beat_majority(spark):
    folder = _folder()
    logistic = modelling.logistic_classifier_train(spark, folder)
    assert logistic.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert logistic.filter(F.col("prediction") != (F.col("probability") > 0.3).cast("int")).count() == 0
    acc, majority = _accuracy_vs_majority(logistic)
    assert acc >= majority
    acc, majority = _accuracy_vs_majority(modelling.forest_classifier_train(spark, folder))
    assert acc >= majority


def test_feature_roles_and_split(spark):
    folder = _folder()
    roles = modelling.vehicle_feature_roles(spark, folder).orderBy("slot").collect()
    assert [r["role"] for r in roles] == sorted([r["role"] for r in roles], key=lambda x: x != "one_hot")
    assert [r["name"] for r in roles if r["role"] == "numeric"] == modelling.NUMERIC
    split = modelling.vehicle_split(spark, folder)
    again = modelling.vehicle_split(spark, folder).repartition(5)
    assert split.exceptAll(again).count() == 0
    big = spark.range(20000).select(F.col("id").alias("vehicle_id"))
    from tessera.operators.features import split_label
    share = big.select(split_label(F.col("vehicle_id"), 40, 0.8).alias("s")).filter("s = 'test'").count() / 20000
    assert 0.18 <= share <= 0.22


def test_batch_predict_reuses_saved_model(spark):
    folder = _folder()
    first = {r["vehicle_id"]: r["Prediction_linear"] for r in modelling.batch_predict(spark, folder).collect()}
    second = {r["vehicle_id"]: r["Prediction_linear"] for r in modelling.batch_predict(spark, folder).collect()}
    assert first == second and len(first) > 0


def test_feature_analysis_report(spark):
    rows = modelling.feature_analysis_report(spark, _folder()).collect()
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    assert all((r["pearson"] is None) == (r["kind"] == "categorical") for r in rows)


def test_chi_square_matches_contingency_sql(spark):
    folder = _folder()
    tests = modelling.vehicle_chi_square(spark, folder).select("feature", "statistic", "dof")
    assert_same_rows(tests, duck(folder), modelling.VEHICLE_CHI_SQUARE_STATISTIC_SQL)
    ranked = modelling.vehicle_chi_square_select(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2]


def test_forecasts_shape_and_intervals(spark):
    folder = _folder()
    series = forecasting.regular(spark, folder).select("series_name").distinct().count()
    for job in (forecasting.forecast_holt_winters, forecasting.forecast_sarima, forecasting.forecast_auto_arima):
        out = job(spark, folder)
        assert out.count() == 12 * series
        assert out.filter(F.col("forecast").isNull() | F.isnan("forecast")).count() == 0
        if "lower" in out.columns:
            assert out.filter((F.col("lower") > F.col("forecast")) | (F.col("upper") < F.col("forecast"))).count() == 0


def test_kmeans_topics_and_products(spark):
    folder = _folder()
    clusters = mining.point_clusters(spark, folder)
    k = clusters.select("cluster").distinct().count()
    assert 1 <= k <= 10 and clusters.count() == spark.read.parquet(f"{folder}/cluster_points.parquet").count()
    topics = mining.review_topics(spark, folder).collect()
    assert sorted(r["topic"] for r in topics) == list(range(20))
    for r in topics:
        w = r["termWeights"]
        assert len(r["terms"]) == 10 == len(set(r["terms"])) and all(0 <= x <= 1 for x in w) and w == sorted(w, reverse=True)
    baskets = spark.read.parquet(f"{folder}/baskets.parquet").filter(F.col("products").isNotNull())
    n = baskets.count()
    exact = {r[0]: r[1] for r in baskets.select(F.explode(F.array_distinct("products")).alias("p")).filter("p is not null").groupBy("p").count().collect()}
    got = {r["product"]: r["est_baskets"] for r in mining.frequent_products(spark, folder).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.05 * n)
    assert all(exact[p] >= 0.04 * n and abs(v - exact[p]) <= 0.01 * n for p, v in got.items())


def test_arima_orders_ignore_the_unit_and_coefficients_come_back():
    for seed in range(10):
        noise = np.random.default_rng(seed).normal(size=300)
        assert choose_order(noise) == choose_order(1000 * noise)
    shocks = np.random.default_rng(1).normal(size=1500)
    w = np.zeros(1500)
    for t in range(14, 1500):
        w[t] = 0.4 * w[t - 1] + shocks[t] + 0.5 * shocks[t - 1] - 0.6 * shocks[t - 12] - 0.3 * shocks[t - 13]
    fit = _Arma(w[100:], 1, 1, 0, 1, 12, const=False).coefficients
    assert abs(fit["ar"][0] - 0.4) < 0.1 and abs(fit["ma"][0] - 0.5) < 0.1 and abs(fit["seasonal_ma"][0] + 0.6) < 0.1


def test_holt_winters_with_given_factors_follows_its_recurrence(spark):
    folder = _folder()
    got = {(r["series_name"], r["step"]): r["forecast"] for r in forecasting.custom_holt_winters(spark, folder).collect()}
    series: dict[tuple, list] = {}
    for r in forecasting.regular(spark, folder).orderBy("bucket").collect():
        series.setdefault((r["series_name"], r["grain"]), []).append(r["y"])
    seasons, expected = {"hour": 24, "day": 7, "week": 52, "month": 12, "quarter": 4}, 0
    for (name, grain), y in series.items():
        m = seasons[grain] if len(y) >= 2 * seasons[grain] else 2
        if len(y) < 4:
            continue
        level = sum(y[:m]) / m
        trend, season = (sum(y[m:2 * m]) / m - level) / m, [v - level for v in y[:m]]
        for t in range(m, len(y)):
            ahead, before = level + trend, level
            level = 0.5 * (y[t] - season[t - m]) + 0.5 * ahead
            trend = 0.3 * (level - before) + 0.7 * trend
            season.append(0.2 * (y[t] - ahead) + 0.8 * season[t - m])
        for h in range(1, 13):
            assert math.isclose(got[name, h], level + h * trend + season[len(y) - m + (h - 1) % m], rel_tol=1e-9, abs_tol=1e-6)
            expected += 1
    assert expected == len(got)


def test_association_rules_equal_a_count_of_all_subsets(spark):
    baskets = [["a", "b", "c"], ["a", "b", "b", None], ["b", "a"], ["c"], [], None, ["c", "b", "a"]]
    got = {(tuple(r["x"]), tuple(r["y"])): r for r in association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "items", 0.3).collect()}
    kept = [set(b) for b in baskets if b is not None]
    freq = {s: sum(set(s) <= b for b in kept) for k in (1, 2, 3) for s in itertools.combinations("abc", k)}
    want = {(x, tuple(sorted(set(s) - set(x)))): n for s, n in freq.items() if n > 1 for k in range(1, len(s)) for x in itertools.combinations(s, k)}
    assert {k: r["freq"] for k, r in got.items()} == want
    for (x, y), r in got.items():
        assert math.isclose(r["confidence"], r["freq"] / freq[x]) and math.isclose(r["lift"], r["freq"] * len(kept) / freq[x] / freq[y])
