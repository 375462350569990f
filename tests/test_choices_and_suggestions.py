"""Methods compared on held-out rows, datasets completed by a model, and products suggested for baskets."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from support import data_folder, duck
from tessera.operators.mining import item_suggestions
from tessera.plans import modelling
from tessera.plans.recipe import replay
from tessera.session import job_dir
from tessera.sources.files import latest_model_path, read_current

PREDICTORS = modelling.NUMERIC + modelling.CATEGORICAL


def least_squares(rows, levels_of):
    """Design matrix of rows: numbers, and a 0/1 column for each category of ``levels_of``."""
    numbers = rows[modelling.NUMERIC].to_numpy(float)
    slots = [(rows[c] == v).to_numpy(float) for c in modelling.CATEGORICAL for v in sorted(levels_of[c].unique())]
    return np.column_stack([np.ones(len(rows)), numbers, *slots])


def predicted(train, rows):
    weights = np.linalg.lstsq(least_squares(train, train), train["mpg"].to_numpy(float), rcond=None)[0]
    return least_squares(rows, train) @ weights


def known(rows, train):
    return rows[np.logical_and.reduce([rows[c].isin(train[c].unique()) for c in modelling.CATEGORICAL])]


def test_suggestions_equal_those_of_all_subsets(spark):
    baskets = [["a", "b", "c"], ["a", "b", "b", None], ["b", "a"], ["c"], [], None, ["c", "b", "a"], ["c", "d", "a"], ["d", "b"], ["c", None, "b"], ["e"]]
    df = spark.createDataFrame(list(enumerate(baskets)), "id long, items array<string>")
    got = {(r["id"], r["product"]): r["confidence"] for r in item_suggestions(df, "id", "items", 0.2).collect()}
    kept = {i: set(b) - {None} for i, b in enumerate(baskets) if b is not None}
    freq = {frozenset(s): sum(set(s) <= b for b in kept.values()) for k in range(1, 6) for s in itertools.combinations("abcde", k)}
    want = defaultdict(float)
    for (i, basket), (s, n) in itertools.product(kept.items(), freq.items()):
        if n >= 2 and len(s) > 1 and len(s - basket) == 1:
            want[i, *(s - basket)] = max(want[i, *(s - basket)], n / freq[s & basket])
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)


def test_no_baskets_give_no_suggestions(spark):
    assert item_suggestions(spark.createDataFrame([], "id long, items array<string>"), "id", "items").isEmpty()


def test_regression_methods_are_judged_on_held_out_rows(spark):
    folder = data_folder("sf0.01")
    got = {r["method"]: r for r in modelling.best_regression(spark, folder).collect()}
    assert list(got) == ["linear", "ridge", "lasso", "forest", "boosted"]
    rows = duck(folder).execute(f"SELECT vehicle_id, mpg, {', '.join(PREDICTORS)} FROM vehicles").df().dropna()
    errors = []
    for fold in range(5):
        train = rows[rows["vehicle_id"] % 5 != fold]
        held_out = known(rows[rows["vehicle_id"] % 5 == fold], train)
        errors.extend((predicted(train, held_out) - held_out["mpg"]) ** 2)
    assert math.isclose(got["linear"]["rmse"], math.sqrt(np.mean(errors)), rel_tol=1e-6)
    best = min(got.values(), key=lambda r: r["rmse"])
    assert [m for m, r in got.items() if r["chosen"]] == [best["method"]] and best["rmse"] < rows["mpg"].std()
    assert latest_model_path(spark, job_dir(spark, "models/best_regression", folder) + "/pipeline")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_completed_listings_equal_a_direct_fit(spark, name):
    folder = data_folder(name)
    got = {r["vehicle_id"]: r for r in modelling.completed_listings(spark, folder).collect()}
    clean = duck(folder).execute("""
        SELECT * REPLACE (CASE WHEN weight > 10000 AND NOT isnan(weight) THEN weight / 10 ELSE weight END AS weight)
        FROM (SELECT min(vehicle_id) AS vehicle_id, * EXCLUDE vehicle_id FROM vehicles GROUP BY ALL)""").df()
    ready = clean.dropna(subset=PREDICTORS)
    train, todo = ready[ready["mpg"].notna()], known(ready[ready["mpg"].isna()], ready[ready["mpg"].notna()])
    want = dict(zip(todo["vehicle_id"], predicted(train, todo)))
    assert set(got) == set(clean["vehicle_id"]) and {i for i, r in got.items() if r["predicted"]} == set(want) != set()
    assert all(math.isclose(got[i]["mpg"], v, rel_tol=1e-6) for i, v in want.items())
    for row in clean.itertuples():
        assert got[row.vehicle_id]["weight"] == row.weight or math.isnan(row.weight)
        if row.vehicle_id not in want:
            assert got[row.vehicle_id]["mpg"] == (None if math.isnan(row.mpg) else row.mpg)
    versions = read_current(spark, job_dir(spark, "datasets/vehicle_listings", folder) + "/final")
    assert set(clean.columns) < set(versions.columns)


def test_repeats_are_equal_in_all_but_the_key(spark):
    nan = float("nan")
    df = spark.createDataFrame([(3, "a", nan), (1, "a", nan), (2, None, None), (5, None, None), (4, "A", nan), (6, "a", 0.5)], "id int, t string, x double")
    assert sorted(r["id"] for r in replay(df, [{"verb": "drop_repeats", "key": "id"}]).collect()) == [1, 2, 4, 6]
