"""Statistics, feature preparation and model jobs on the vehicle listings.

Training jobs save preparation and model together below the shared folder and
write their reports (metrics, equation, diagnostics, split assignment) as tables
next to the model.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.operators import columns, diagnostics, models, profile, stats
from tessera.operators.features import FEATURES, FeatureSpec, complete_rows, fit_preparation, known_levels, slot_names, slot_table, split_label
from tessera.plans.recipe import run_recipe
from tessera.session import job_dir
from tessera.sources.files import latest_model_path, save_model, write_version
from tessera.sources.tables import read_table

NUMERIC = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
CATEGORICAL = ["fuel_type", "origin", "transmission"]
MPG_SPEC = FeatureSpec(numeric=NUMERIC, categorical=CATEGORICAL, label="mpg")
SEED = 40


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicles")


def _model_dir(spark: SparkSession, folder: str, name: str) -> str:
    return job_dir(spark, f"models/{name}", folder)


# ---- statistics ------------------------------------------------------------------------

def vehicle_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of mpg and the numeric features."""
    return stats.pearson_matrix(_vehicles(spark, folder), ["mpg"] + NUMERIC)


CHI_FEATURES = ["transmission", "origin", "cylinders", "make"]


def vehicle_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence of categorical features with fuel type."""
    return stats.chi_square_tests(_vehicles(spark, folder), "fuel_type", CHI_FEATURES)


def vehicle_chi_square_select(spark: SparkSession, folder: str) -> DataFrame:
    """The two features most dependent on fuel type by chi-square."""
    return stats.chi_square_select(vehicle_chi_square(spark, folder), 2)


def vehicle_string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered category indexes."""
    return stats.string_indexes(_vehicles(spark, folder), ["make", "fuel_type", "transmission", "origin"])


def vehicle_feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Slots of the fitted mpg feature preparation; the preparation is saved for scoring."""
    spec = FeatureSpec(numeric=NUMERIC, categorical=CATEGORICAL)
    df = _vehicles(spark, folder)
    prep = fit_preparation(df, spec)
    save_model(prep, f"{_model_dir(spark, folder, 'preparation')}/pipeline")
    return slot_table(spark, slot_names(prep.transform(df.limit(0)), spec))


def vehicle_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 train/test assignment from a hash of vehicle_id and seed 40."""
    return _vehicles(spark, folder).select("vehicle_id", split_label(F.col("vehicle_id"), SEED, 0.8).alias("split"))


# ---- regression ------------------------------------------------------------------------

def _write_reports(spark: SparkSession, root: str, trained: models.Trained, prediction: str, predictors: int,
                   key: str = "vehicle_id", target: str = "mpg") -> None:
    """Test metrics, split assignment, residual, scale-location, Q-Q and predicted-vs-actual tables."""
    sc = models.scored(trained).select(key, models.SPLIT, target, prediction).persist()
    try:
        test = sc.filter(F.col(models.SPLIT) == "test")
        write_version(diagnostics.regression_metrics(test, target, prediction, predictors), f"{root}/test_metrics")
        write_version(sc.select(key, models.SPLIT), f"{root}/split")
        write_version(diagnostics.residuals(sc, key, target, prediction), f"{root}/residuals_fitted")
        write_version(diagnostics.scale_location(sc, key, target, prediction), f"{root}/scale_location")
        write_version(diagnostics.predicted_vs_actual(sc, key, models.SPLIT, target, prediction), f"{root}/pred_vs_actual")
        resid = diagnostics.residuals(test, key, target, prediction)
        write_version(diagnostics.qq_points(resid, key, "residual"), f"{root}/qq_plot")
    finally:
        sc.unpersist()


def _training_frame(spark: SparkSession, folder: str, table: str, relationships: dict[str, list[str]] | None) -> DataFrame:
    df = read_table(spark, folder, table)
    return columns.transform_columns(df, relationships) if relationships else df


def _train_linear(spark: SparkSession, folder: str, name: str, reg: float, elastic: float, reports: bool = True,
                  table: str = "vehicles", spec: FeatureSpec = MPG_SPEC, key: str = "vehicle_id",
                  relationships: dict[str, list[str]] | None = None) -> models.Trained:
    est = LinearRegression(featuresCol=FEATURES, labelCol=spec.label, predictionCol=f"Prediction_{name}", regParam=reg,
                           elasticNetParam=elastic, standardization=True, solver="normal" if elastic == 0 else "auto")
    trained = models.train(_training_frame(spark, folder, table, relationships), spec, est, key, SEED)
    root = _model_dir(spark, folder, name)
    models.save(trained, f"{root}/pipeline", spec)
    if reports:
        _write_reports(spark, root, trained, f"Prediction_{name}", len(trained.slots), key, spec.label)
    return trained


def linear_regression_job(spark: SparkSession, folder: str, table: str = "vehicles", target: str = "mpg",
                          numeric: tuple[str, ...] = tuple(NUMERIC), categorical: tuple[str, ...] = tuple(CATEGORICAL),
                          relationships: dict[str, list[str]] | None = None, model_name: str = "linear",
                          key: str = "vehicle_id") -> DataFrame:
    """Least-squares regression of ``target`` on the predictors of ``table``.

    ``relationships`` ({square|cube|quartic|sqrt|log10|exp: [columns]}) replaces
    predictors by transforms first.  Preparation and model are saved together
    under ``model_name``; test metrics, the equation, residual, scale-location,
    Q-Q and predicted-vs-actual tables and the split are written beside them.
    Returns the coefficient table.
    """
    spec = FeatureSpec(numeric=list(numeric), categorical=list(categorical), label=target)
    trained = _train_linear(spark, folder, model_name, 0.0, 0.0, True, table, spec, key, relationships)
    root = _model_dir(spark, folder, model_name)
    lr = trained.estimator
    eq = models.equation(target, lr.intercept, [s[0] for s in trained.slots], list(lr.coefficients))
    write_version(spark.createDataFrame([(eq,)], "equation string"), f"{root}/equation")
    return models.coefficient_table(spark, trained)


def linear_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares mpg model: coefficient table; model, metrics, equation and diagnostics saved."""
    return linear_regression_job(spark, folder)


def nonlinear_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares mpg model after relationship transforms: log10 of weight, square root of horsepower."""
    return linear_regression_job(spark, folder, relationships={"log10": ["weight"], "sqrt": ["horsepower"]}, model_name="linear_nonlinear")


def ridge_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge (L2 0.05) mpg model with coefficient table."""
    return models.coefficient_table(spark, _train_linear(spark, folder, "ridge", 0.05, 0.0))


def lasso_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso (L1 0.05) mpg model; coefficients only."""
    return models.coefficient_table(spark, _train_linear(spark, folder, "lasso", 0.05, 1.0), with_errors=False)


def _train_trees(spark: SparkSession, folder: str, name: str, est) -> models.Trained:
    trained = models.train(_vehicles(spark, folder), MPG_SPEC, est, "vehicle_id", SEED)
    root = _model_dir(spark, folder, name)
    models.save(trained, f"{root}/pipeline", MPG_SPEC)
    _write_reports(spark, root, trained, f"Prediction_{name}", len(trained.slots))
    tree = trained.estimator
    write_version(spark.createDataFrame([(len(tree.trees), [float(w) for w in tree.treeWeights])], "trees int, tree_weights array<double>"),
                  f"{root}/trees")
    return trained


def forest_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """10-tree forest for mpg: importances per slot; model and test metrics saved."""
    est = RandomForestRegressor(featuresCol=FEATURES, labelCol="mpg", predictionCol="Prediction_forest", numTrees=10, seed=SEED)
    return models.importance_table(spark, _train_trees(spark, folder, "forest", est))


def gbt_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (20 rounds, depth 5) for mpg, saved under their own name."""
    est = GBTRegressor(featuresCol=FEATURES, labelCol="mpg", predictionCol="Prediction_gbt", maxIter=20, maxDepth=5, seed=SEED)
    return models.importance_table(spark, _train_trees(spark, folder, "gbt", est))


def regression_equation(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of mpg on weight and acceleration written as an equation."""
    cols = ["mpg", "weight", "acceleration"]
    data = VectorAssembler(inputCols=["weight", "acceleration"], outputCol=FEATURES).transform(complete_rows(_vehicles(spark, folder), cols))
    lr = LinearRegression(featuresCol=FEATURES, labelCol="mpg", solver="normal").fit(data)
    b = [float(x) for x in lr.coefficients]
    eq = models.equation("mpg", lr.intercept, ["weight", "acceleration"], b)
    half = lambda x: float(models._half_up(x))
    schema = StructType([StructField("equation", StringType()), StructField("intercept", DoubleType()),
                         StructField("weight_coef", DoubleType()), StructField("acceleration_coef", DoubleType())])
    return spark.createDataFrame([(eq, half(lr.intercept), half(b[0]), half(b[1]))], schema)


def _regressors() -> dict:
    """The regression methods to choose from, best liked first."""
    common = {"featuresCol": FEATURES, "labelCol": "mpg"}
    return {
        "linear": LinearRegression(**common),
        "ridge": LinearRegression(regParam=0.05, **common),
        "lasso": LinearRegression(regParam=0.05, elasticNetParam=1.0, **common),
        "forest": RandomForestRegressor(numTrees=10, seed=SEED, **common),
        "boosted": GBTRegressor(maxIter=20, maxDepth=5, seed=SEED, **common),
    }


def _fold_errors(train: DataFrame, held_out: DataFrame, methods: dict) -> tuple[int, dict[str, float]]:
    """Number of predicted rows and each method's sum of squared errors on ``held_out``, fitted on ``train`` alone."""
    if train.isEmpty():
        return 0, dict.fromkeys(methods, 0.0)
    held_out = held_out.where(known_levels(train, CATEGORICAL))
    prep = fit_preparation(train, MPG_SPEC)
    rows = prep.transform(train).select(FEATURES, "mpg").persist()
    try:
        fitted = {name: method.fit(rows) for name, method in methods.items()}
    finally:
        rows.unpersist()
    scored = prep.transform(held_out)
    for name, model in fitted.items():
        scored = model.setPredictionCol(name).transform(scored)
    sums = scored.agg(F.count("*").alias("n"), *(F.coalesce(F.sum((F.col(m) - F.col("mpg")) ** 2), F.lit(0.0)).alias(m) for m in methods)).first()
    return sums["n"], {m: sums[m] for m in methods}


def best_regression(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Each regression method's error for mpg on held-out vehicles; the best one is saved, trained on all vehicles.

    The remainder of vehicle_id names a vehicle's fold.  A vehicle with a category that the other folds lack isn't
    predicted; if that leaves none, the errors are null and no method is chosen or saved.
    """
    methods = _regressors()
    kept = complete_rows(_vehicles(spark, folder), MPG_SPEC.columns).select("vehicle_id", *MPG_SPEC.columns).persist()
    try:
        fold = F.pmod("vehicle_id", F.lit(folds))
        # The folds don't depend on each other, so their Spark jobs run side by side.
        with ThreadPoolExecutor(folds) as pool:
            results = list(pool.map(lambda i: _fold_errors(kept.where(fold != i), kept.where(fold == i), methods), range(folds)))
        n = sum(count for count, _ in results)
        rmse = {m: math.sqrt(sum(errors[m] for _, errors in results) / n) if n else None for m in methods}
        best = min(rmse, key=rmse.get) if n else None
        if best:
            trained = models.train(kept, MPG_SPEC, methods[best], "vehicle_id", SEED, train_share=1.0)
            models.save(trained, f"{_model_dir(spark, folder, 'best_regression')}/pipeline", MPG_SPEC)
    finally:
        kept.unpersist()
    return spark.createDataFrame([(m, e, m == best) for m, e in rmse.items()], "method string, rmse double, chosen boolean")


# Repeated listings go, and a weight with a digit too many is mended.
LISTING_RECIPE = [
    {"verb": "drop_repeats", "key": "vehicle_id"},
    {"verb": "derive", "output": "weight", "expression": "if(weight > 10000, weight / 10, weight)"},
]


def _finite(df: DataFrame, columns: list[str]) -> Column:
    """Condition that no column is null, NaN or infinite."""
    known = F.lit(True)
    for c in columns:
        known = known & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, DoubleType):
            known = known & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return known


def completed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle listings cleaned by a recipe, with unknown mpg filled in by a least-squares model of the cleaned ones.

    The cleaned dataset is one version, the completed one, with all its columns, the next.  An unknown mpg becomes
    null where a predictor is unknown or a category doesn't occur among the rows that the model was fitted on.
    """
    root = job_dir(spark, "datasets/vehicle_listings", folder)
    clean = run_recipe(spark, _vehicles(spark, folder), LISTING_RECIPE, root)
    has_mpg, has_predictors = _finite(clean, ["mpg"]), _finite(clean, NUMERIC + CATEGORICAL)
    fitted = clean.where(has_mpg & has_predictors)
    can_fill = ~has_mpg & has_predictors & known_levels(fitted, CATEGORICAL)
    rest = clean.where(~can_fill).withColumns({"mpg": F.when(has_mpg, F.col("mpg")), "predicted": F.lit(False)})
    if fitted.isEmpty():
        completed = rest
    else:
        estimator = LinearRegression(featuresCol=FEATURES, labelCol="mpg", predictionCol="Prediction_mpg")
        trained = models.train(fitted, MPG_SPEC, estimator, "vehicle_id", SEED, train_share=1.0)
        models.save(trained, f"{_model_dir(spark, folder, 'listing_mpg')}/pipeline", MPG_SPEC)
        filled = trained.pipeline.transform(clean.where(can_fill)).withColumns({"mpg": F.col("Prediction_mpg"), "predicted": F.lit(True)})
        completed = filled.select(*rest.columns).unionByName(rest)
    return spark.read.parquet(write_version(completed, f"{root}/final")).select("vehicle_id", "weight", "mpg", "predicted")


# ---- classification --------------------------------------------------------------------

CLASS_NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]


def logistic_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of 'hybrid or not': test rows with probability and 0.3-threshold prediction."""
    df = _vehicles(spark, folder).filter(F.col("fuel_type").isNotNull())
    df = df.withColumn("label", (F.col("fuel_type") == "hybrid").cast("int"))
    spec = FeatureSpec(numeric=CLASS_NUMERIC, categorical=["origin", "transmission"], label="label")
    est = LogisticRegression(featuresCol=FEATURES, labelCol="label", maxIter=5, regParam=0.1, elasticNetParam=1.0, threshold=0.3)
    trained = models.train(df, spec, est, "vehicle_id", SEED)
    root = _model_dir(spark, folder, "logistic")
    models.save(trained, f"{root}/pipeline")
    test = models.scored(trained).filter(F.col(models.SPLIT) == "test")
    out = test.select("vehicle_id", F.col("label").cast("int").alias("label"), models.probability_of("probability").alias("probability"))
    out = out.withColumn("prediction", (F.col("probability") > 0.3).cast("int"))
    write_version(diagnostics.accuracy(out, "label", "prediction"), f"{root}/test_accuracy")
    return out


def forest_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """10-tree forest for fuel type: test rows with label text and predicted text."""
    spec = FeatureSpec(numeric=CLASS_NUMERIC, categorical=["origin", "transmission"], label="fuel_type")
    indexer = StringIndexer(inputCol="fuel_type", outputCol="label", stringOrderType="frequencyDesc")
    est = RandomForestClassifier(featuresCol=FEATURES, labelCol="label", numTrees=10, seed=SEED)
    trained = models.train(_vehicles(spark, folder), spec, est, "vehicle_id", SEED, label_stages=[indexer])
    labels = trained.pipeline.stages[-2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    full = PipelineModel(stages=trained.pipeline.stages + [to_text])
    root = _model_dir(spark, folder, "forest_classifier")
    save_model(full, f"{root}/pipeline")
    test = to_text.transform(models.scored(trained)).filter(F.col(models.SPLIT) == "test")
    out = test.select("vehicle_id", F.col("fuel_type").alias("label"), F.col("predicted_label").alias("prediction"))
    write_version(diagnostics.accuracy(out, "label", "prediction"), f"{root}/test_accuracy")
    return out


# ---- feature analysis and scoring --------------------------------------------------------

def feature_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked for mpg by Pearson r and 10-tree forest importance (one-hot slots summed).

    Category counts and the numeric summary are written next to the report.
    """
    df = _vehicles(spark, folder)
    kept = complete_rows(df, MPG_SPEC.columns)
    est = RandomForestRegressor(featuresCol=FEATURES, labelCol="mpg", numTrees=10, seed=SEED)
    trained = models.train(df, MPG_SPEC, est, "vehicle_id", SEED)
    imp = trained.estimator.featureImportances.toArray()
    per_column: dict[str, float] = {}
    for (name, source, role), v in zip(trained.slots, imp):
        per_column[source] = per_column.get(source, 0.0) + float(v)
    corr = kept.agg(*[stats.correlation("mpg", c).alias(c) for c in NUMERIC])
    rows = [(c, "numeric", per_column.get(c, 0.0)) for c in NUMERIC] + [(c, "categorical", per_column.get(c, 0.0)) for c in CATEGORICAL]
    base = spark.createDataFrame(rows, "feature string, kind string, importance double")
    pearson = corr.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c), 4).alias("pearson")) for c in NUMERIC])).alias("s")).select("s.*")
    root = _model_dir(spark, folder, "feature_analysis")
    write_version(profile.category_counts(kept, CATEGORICAL), f"{root}/category_counts")
    write_version(profile.numeric_summary(kept, NUMERIC + ["mpg"]), f"{root}/numeric_summary")
    return base.join(F.broadcast(pearson), "feature", "left").select("feature", "kind", "pearson", "importance")


def category_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked for fuel type by chi-square test and 10-tree forest importance (one-hot slots summed).

    Category counts, the target's included, and the numeric summary are written next to the report.
    """
    categorical = ["origin", "transmission"]
    spec = FeatureSpec(numeric=CLASS_NUMERIC, categorical=categorical, label="fuel_type")
    kept = complete_rows(_vehicles(spark, folder), spec.columns)
    indexer = StringIndexer(inputCol="fuel_type", outputCol="label", stringOrderType="frequencyDesc")
    trained = models.train(kept, spec, RandomForestClassifier(featuresCol=FEATURES, labelCol="label", numTrees=10, seed=SEED), "vehicle_id", SEED, label_stages=[indexer])
    share = dict.fromkeys(CLASS_NUMERIC + categorical, 0.0)
    for (_, source, _), value in zip(trained.slots, trained.estimator.featureImportances.toArray(), strict=True):
        share[source] += float(value)
    rows = [(c, "categorical" if c in categorical else "numeric", v) for c, v in share.items()]
    tests = stats.chi_square_tests(kept, "fuel_type", categorical).withColumns({c: F.round(c, 4) for c in ("statistic", "p_value")})
    root = _model_dir(spark, folder, "category_analysis")
    write_version(profile.category_counts(kept, [*categorical, "fuel_type"]), f"{root}/category_counts")
    write_version(profile.numeric_summary(kept, CLASS_NUMERIC), f"{root}/numeric_summary")
    # A row for each feature on either side.
    report = spark.createDataFrame(rows, "feature string, kind string, importance double").join(F.broadcast(tests), "feature", "left")
    return report.select("feature", "kind", "statistic", "dof", "p_value", "importance")


def filled_fuel_types(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Vehicles with missing fuel types filled in by the classifier at ``model_path`` (default: that of the training job); the whole dataset is written."""
    root = _model_dir(spark, folder, "forest_classifier")
    if model_path is None and latest_model_path(spark, f"{root}/pipeline") is None:
        forest_classifier_train(spark, folder)
    filled = models.fill_categories(_vehicles(spark, folder), model_path or latest_model_path(spark, f"{root}/pipeline"))
    return spark.read.parquet(write_version(filled, f"{root}/filled")).select("vehicle_id", "fuel_type", "filled")


def forest_model_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of the saved mpg forest: its test, prediction, path from the root and the vehicles that reach it."""
    root = _model_dir(spark, folder, "forest")
    if latest_model_path(spark, f"{root}/pipeline") is None:
        forest_regression_train(spark, folder)
    model, df = models.load(spark, f"{root}/pipeline"), complete_rows(_vehicles(spark, folder), MPG_SPEC.columns)
    slots = slot_names(PipelineModel(stages=model.stages[:-1]).transform(df.limit(0)), MPG_SPEC)
    return models.forest_rules(model, df, [name for name, _, _ in slots])


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles without mpg scored by the saved least-squares model, never refitted.

    The scored dataset (all input columns plus Prediction_linear) is written as a
    new version next to the model, not over the input.
    """
    root = _model_dir(spark, folder, "linear")
    model = models.load(spark, f"{root}/pipeline")
    if model is None:
        _train_linear(spark, folder, "linear", 0.0, 0.0, reports=True)
        model = models.load(spark, f"{root}/pipeline")
    todo = complete_rows(_vehicles(spark, folder).filter(F.col("mpg").isNull()), NUMERIC + CATEGORICAL)
    out = model.transform(todo)
    keep = [c for c in todo.columns] + ["Prediction_linear"]
    written = write_version(out.select(*keep), f"{root}/scored")
    return spark.read.parquet(written).select("vehicle_id", "Prediction_linear")


# ---- reference SQL (DuckDB dialect) for the jobs above, over the tables as views ----

_PEARSON_COLUMNS = ["mpg"] + NUMERIC
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in _PEARSON_COLUMNS)

VEHICLE_PEARSON_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{a}' AS row_name, '{b}' AS col_name, 1.0 AS r" if a == b else
     f"SELECT '{a}' AS row_name, '{b}' AS col_name, round(corr({a}, {b}), 4) AS r FROM vehicles WHERE {_COMPLETE}")
    for a in _PEARSON_COLUMNS for b in _PEARSON_COLUMNS
)

VEHICLE_STRING_INDEX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, {c}) - 1)::INT AS idx FROM vehicles WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ["make", "fuel_type", "transmission", "origin"]
)

# Statistic and degrees of freedom only: the chi-square tail has no SQL function.
VEHICLE_CHI_SQUARE_STATISTIC_SQL = """
WITH k AS (SELECT fuel_type AS y, transmission, origin, cylinders::VARCHAR AS cylinders, make FROM vehicles
           WHERE fuel_type IS NOT NULL AND transmission IS NOT NULL AND origin IS NOT NULL AND cylinders IS NOT NULL AND make IS NOT NULL),
c AS (SELECT 'transmission' AS feature, transmission AS x, y FROM k UNION ALL SELECT 'origin', origin, y FROM k
      UNION ALL SELECT 'cylinders', cylinders, y FROM k UNION ALL SELECT 'make', make, y FROM k),
o AS (SELECT feature, x, y, count(*) AS o FROM c GROUP BY ALL),
e AS (SELECT *, sum(o) OVER (PARTITION BY feature, x) AS rt, sum(o) OVER (PARTITION BY feature, y) AS ct,
             sum(o) OVER (PARTITION BY feature) AS n FROM o)
SELECT feature, sum(o * o / (rt * ct / n)) - any_value(n) AS statistic,
       ((count(DISTINCT x) - 1) * (count(DISTINCT y) - 1))::INT AS dof
FROM e GROUP BY feature HAVING count(DISTINCT x) > 1
"""
