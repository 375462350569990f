"""Operator checks on small frames built here (odd rows included) against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tessera.functions.stemmer import stem
from tessera.functions.text import deletion_variants, fingerprint
from tessera.operators import cluster, diagnostics, edits, mining, stats
from tessera.operators.facets import NumericFacet, TextFacet, TimelineFacet, ValidityFacet, ValueFacet, apply_facets, facet_value_counts
from tessera.operators.valence import valence_scores
from tessera.plans import recipe
from tessera.sources.files import import_csv, read_current, sanitize_name, write_version


def test_porter_examples_from_the_paper():
    pairs = {
        "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre", "plastered": "plaster",
        "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
        "falling": "fall", "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
        "valenci": "valenc", "digitizer": "digit", "conformabli": "conform", "generalizations": "gener", "oscillators": "oscil",
        "triplicate": "triplic", "formative": "form", "electrical": "electr", "hopeful": "hope", "goodness": "good",
        "revival": "reviv", "allowance": "allow", "adjustment": "adjust", "adoption": "adopt", "controll": "control",
        "roll": "roll", "is": "is",
    }
    assert {w: stem(w) for w in pairs} == pairs


def test_fingerprint_and_deletion_variants(spark):
    # Made-up company spellings, with null, empty and accented values.
    rows = [("Acme, Inc.",), ("inc  ACME",), ("Ãcme Inc",), ("",), (None,), ("  Zeta\tco ",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(fingerprint(F.col("v"))).collect()]
    assert got == ["acme inc", "acme inc", "acme inc", "", None, "co zeta"]
    variants = df.select(deletion_variants(F.lit("abc"), 2).alias("d")).first()["d"]
    assert set(variants) == {"abc", "bc", "ac", "ab", "a", "b", "c"}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_levenshtein_clusters_equal_brute_force(spark):
    # Made-up brand spellings with repeats so counts differ; includes short, empty and null values.
    values = (["Toyota"] * 6 + ["Toyta"] * 2 + ["toyota"] * 3 + ["Tyoota"] + ["Honda"] * 5 + ["Hondaa"] + ["Hnda"]
              + ["Kia"] * 4 + ["Ki"] + ["K"] + [""] * 2 + [None] + ["Škoda"] * 2 + ["Skoda"])
    df = spark.createDataFrame([(v,) for v in values], "make string")
    got = {r["value"]: (r["rows"], r["recommended"], r["distance"]) for r in cluster.cluster_levenshtein(df, "make", 2).collect()}
    counts: dict[str, int] = {}
    for v in values:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    want = {}
    for a, na in counts.items():
        cands = [(_levenshtein(a, b), -nb, b) for b, nb in counts.items() if nb > na and _levenshtein(a, b) <= 2]
        if cands:
            d, _, b = min(cands)
            want[a] = (na, b, d)
    assert got == want


def test_duplicate_groups_null_safe(spark):
    # Made-up contacts; null e-mails agree with each other.
    rows = [(1, "Ann", "Acme Inc", None), (2, " ann ", "inc acme", None), (3, "Ann", "Acme", None), (4, "Bo", None, "b@x"), (5, "bo", None, "B@X ")]
    df = spark.createDataFrame(rows, "k long, name string, company string, email string")
    parts = [F.lower(F.trim("name")), fingerprint(F.col("company")), F.lower(F.trim("email"))]
    got = {r["k"]: (r["group_key"], r["group_size"]) for r in cluster.duplicate_groups(df, "k", parts).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 2), 5: (4, 2)}


def test_facets_and_counts(spark):
    rows = [(1, "Kia", "petrol", 2000.0, dt.datetime(2024, 1, 1), 30.0), (2, "kia", None, 2500.0, dt.datetime(2024, 1, 1), 31.0),
            (3, "Kona", None, float("nan"), dt.datetime(2024, 1, 1), 20.0), (4, None, "petrol", 1600.0, dt.datetime(2023, 6, 1, 23), 25.0),
            (5, "Kia", "diesel", 1700.0, dt.datetime(2023, 6, 2), float("nan")), (6, "Kia", "petrol", 1700.0, dt.datetime(2023, 6, 2), 1.0)]
    df = spark.createDataFrame(rows, "id int, make string, fuel string, weight double, at timestamp_ntz, mpg double")
    facets = [TextFacet("make", "starts", "K"), ValueFacet("fuel", ["petrol", "null"]), NumericFacet("weight", 1500, 3000),
              TimelineFacet("at", dt.date(2023, 6, 1), dt.date(2025, 6, 1)), ValidityFacet("mpg")]
    assert sorted(r["id"] for r in apply_facets(df, facets).collect()) == [1, 6]
    counts = {(r[0], r[1]): r[2] for r in facet_value_counts(df, [ValueFacet("fuel", ["petrol"]), ValueFacet("make", ["Kia"])], ["fuel", "make"]).collect()}
    assert counts[("fuel", "petrol")] == 2 and counts[("fuel", None)] == 0 and counts[("make", None)] == 1 and counts[("make", "kia")] == 0


def test_edits_and_drop_keep_null(spark):
    df = spark.createDataFrame([(1, "Active", "x"), (2, None, "y"), (3, "", None), (4, " ACTIVE", "")], "k int, s string, c string")
    out = edits.edit_all(edits.edit_all(df, "s", "Active", "active"), "s", edits.NULL_TARGET, "unknown", [ValidityFacet("c")])
    assert {r["k"]: r["s"] for r in out.collect()} == {1: "active", 2: "unknown", 3: "", 4: " ACTIVE"}
    hp = spark.createDataFrame([(1, 350.0), (2, None), (3, float("nan")), (4, 100.0)], "k int, hp double")
    kept = edits.drop_rows(hp, F.col("hp") > 300, column="hp", keep_null=True)
    assert sorted(r["k"] for r in kept.collect()) == [2, 3, 4]


def test_global_positions_match_a_sorted_list(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, r double").repartition(7)
    got = [(r["position"], r["k"]) for r in diagnostics.global_positions(df, [F.col("r"), F.col("k")]).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))]
    assert sorted(got) == want


def test_qq_points_laws(spark):
    rows = [(i, math.sin(i) * 3 + (i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, residual double")
    qq = sorted(diagnostics.qq_points(df, "k", "residual").collect(), key=lambda r: r["position"])
    assert [r["position"] for r in qq] == list(range(1, 201))
    assert all(a["theoretical"] <= b["theoretical"] and a["practical"] <= b["practical"] for a, b in zip(qq, qq[1:]))
    assert qq[0]["theoretical"] == round(NormalDist().inv_cdf(0.5 / 200), 5)
    assert abs(sum(r["practical"] for r in qq) / 200) < 1e-3


def test_chi_square_tail_and_statistic(spark):
    for x in (0.5, 2.41, 7.0, 30.0):
        assert math.isclose(stats._chi2_sf(x, 2), math.exp(-x / 2), rel_tol=1e-9)
    assert math.isclose(stats._chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    rows = [("a", "x")] * 10 + [("a", "y")] * 5 + [("b", "x")] * 3 + [("b", "y")] * 12 + [("c", None)]
    df = spark.createDataFrame(rows, "f string, y string")
    r = stats.chi_square_tests(df, "y", ["f"]).first()
    n, obs = 30, {("a", "x"): 10, ("a", "y"): 5, ("b", "x"): 3, ("b", "y"): 12}
    rt, ct = {"a": 15, "b": 15}, {"x": 13, "y": 17}
    want = sum((o - rt[f] * ct[y] / n) ** 2 / (rt[f] * ct[y] / n) for (f, y), o in obs.items())
    assert r["dof"] == 1 and math.isclose(r["statistic"], want, rel_tol=1e-9)
    assert math.isclose(r["p_value"], stats._chi2_sf(want, 1), rel_tol=1e-12)


def test_frequent_itemsets_equal_brute_force(spark):
    from itertools import combinations

    # Made-up baskets with repeats, a null element, an empty and a null list.
    baskets = [["a", "b", "a"], ["a", "c"], ["a", "b", "c"], ["b", None], [], None, ["a", "b"], ["c"], ["a", "b", "c", "d"], ["d"]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id int, items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, "items", 0.2, 100).collect()}
    tx = [set(x for x in b if x is not None) for b in baskets if b is not None]
    min_count = max(int(0.2 * len(tx)), 1)
    items = sorted(set().union(*tx))
    want = {}
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            f = sum(1 for t in tx if set(combo) <= t)
            if f >= min_count and f > 1:
                want[combo] = f
    assert got == want


def test_sketches_within_bounds(spark):
    rows = [(i % 997, "x" * (i % 50)) for i in range(20000)]
    df = spark.createDataFrame(rows, "a long, b string")
    est = {r[0]: r[1] for r in mining.approx_distinct(df, ["a", "b"]).collect()}
    assert abs(est["a"] - 997) <= 0.05 * 997 and abs(est["b"] - 50) <= 0.05 * 50
    lengths = sorted(i % 50 for i in range(20000))
    for r in mining.approx_quantiles(df.select(F.length("b").alias("l")), "l", [0.5, 0.9, 0.99]).collect():
        ranks = [i for i, v in enumerate(lengths, 1) if v == r["length"]]
        assert ranks and min(ranks) <= (r["p"] + 0.01) * 20000 and max(ranks) >= (r["p"] - 0.01) * 20000


def test_valence_rules(spark):
    # Made-up texts over a made-up word table.
    words = spark.createDataFrame([("good", 2.0, "valence"), ("bad", -2.0, "valence"), ("very", 0.293, "booster"), ("not", None, "negation")],
                                  "term string, valence double, kind string")
    texts = spark.createDataFrame([(1, "good"), (2, "not good"), (3, "very good"), (4, "good!!"), (5, "plain words"), (6, "")],
                                  "id long, body string")
    out = {r["id"]: r for r in valence_scores(texts, "id", "body", words).collect()}
    assert out[1]["compound"] > 0 > out[2]["compound"]
    assert out[3]["compound"] > out[1]["compound"] and out[4]["compound"] > out[1]["compound"]
    assert out[5]["compound"] == 0.0 and out[5]["neu"] == 1.0
    assert math.isclose(out[1]["compound"], round(2 / math.sqrt(4 + 15), 4))


def test_recipe_rejects_bad_steps_and_undoes(spark):
    df = spark.createDataFrame([(1, " a  b ", "x"), (2, None, "y")], "k long, company string, city string")
    with pytest.raises(ValueError):
        recipe.replay(df, [{"verb": "no_such_verb"}])
    with pytest.raises(ValueError):
        recipe.replay(df, [{"verb": "upper", "columns": ["missing"]}])
    steps = [{"verb": "trim_ws", "columns": ["company"]}, {"verb": "upper", "columns": ["city"]}]
    assert [tuple(r) for r in recipe.undo(df, steps).orderBy("k").collect()] == [(1, "a  b", "x"), (2, None, "y")]
    with pytest.raises(ValueError):
        recipe.sql_step(spark, df, "SELECT nope FROM dataset")


def test_versioned_table_and_csv_import(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.range(3).write.mode("overwrite").parquet(os.path.join(root, "v=00000001"))
    df = spark.range(5)
    write_version(df, os.path.join(root, "t"))
    write_version(read_current(spark, os.path.join(root, "t")).limit(2), os.path.join(root, "t"))
    assert read_current(spark, os.path.join(root, "t")).count() == 2
    # Made-up contact rows: quotes, a line break, an empty quoted field and an empty unquoted field.
    path = os.path.join(root, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"Row Key","Full Name","Notes (free)"\n"1","Ann ""A"" Lee","line1\nline2"\n"2","",\n')
    out = import_csv(spark, path, "contacts", os.path.join(root, "out"))
    assert out.columns == ["Row_Key", "Full_Name", "Notes_free"]
    assert [tuple(r) for r in out.orderBy("Row_Key").collect()] == [("1", 'Ann "A" Lee', "line1\nline2"), ("2", "", None)]
    assert sanitize_name(" Signup Date ") == "Signup_Date" and sanitize_name("No(tes)") == "No(tes)"


def test_more_recipe_verbs(spark):
    df = spark.createDataFrame([(1, "POS", 2.5), (2, "neg", None), (2, "neg", None), (3, None, 7.0)], "k long, s string, x double")
    steps = [
        {"verb": "distinct"},
        {"verb": "recode", "column": "s", "mapping": {"POS": "Positive", "neg": "Negative"}, "default": "Neutral"},
        {"verb": "derive", "output": "x2", "expression": "x * 2"},
        {"verb": "drop_where", "expressions": ["x2 > 10"]},
        {"verb": "to_text", "columns": ["x"]},
        {"verb": "row_id", "output": "rid"},
        {"verb": "limit", "n": 5, "order": [["k", "asc"]]},
    ]
    out = recipe.replay(df, steps)
    assert [(r["k"], r["s"], r["x"], r["x2"]) for r in out.orderBy("k").collect()] == [(1, "Positive", "2.5", 5.0), (2, "Negative", None, None)]
    assert out.select("rid").distinct().count() == 2


def test_set_operations_and_readers(spark):
    from tessera.operators.ordering import except_all, union_all
    from tessera.sources.files import read_csv_typed, read_dataset

    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    assert sorted(r["x"] for r in except_all(a, b).collect()) == [1, 2]
    assert union_all([a, b]).count() == 5
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up word list with a header row, as a lexicon file would come.
    path = os.path.join(root, "words.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("words,weight\ngood,1\nbad,2\n")
    typed = read_csv_typed(spark, path)
    assert typed.schema["weight"].dataType.simpleString() == "int"
    assert read_dataset(spark, path).schema["weight"].dataType.simpleString() == "string"
    a.write.parquet(os.path.join(root, "t.parquet"))
    assert read_dataset(spark, os.path.join(root, "t.parquet")).count() == 3


def test_cast_to_timestamp_reads_day_first_text(spark):
    texts = ["05/03/2024", " 5-3-2024 07:08:09 ", "2024-03-05 23:59:59", "31/02/2024", "05/03/2024  10:00:00", "05/03/2024 24:00:00", "x", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["t"] for r in recipe.replay(df, [{"verb": "cast", "column": "t", "type": "timestamp_ntz"}, {"verb": "row_range", "order": [["i", "asc"]], "first": 1, "last": 9}]).orderBy("i").collect()]
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 7, 8, 9), dt.datetime(2024, 3, 5, 23, 59, 59), *[None] * 6]
    assert recipe.replay(df, [{"verb": "row_count"}]).first()[0] == 9
