"""Model training, reporting and scoring on MLlib.

A trained model is one ``PipelineModel``: the fitted feature preparation followed
by the estimator, saved and loaded as a unit, so scoring new rows never refits an
index or a vocabulary.  Reports (coefficients, importances) pair values with
slot names by position.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.operators.diagnostics import significance
from tessera.operators.features import FeatureSpec, complete_rows, fit_preparation, slot_names, split_label
from tessera.sources.files import latest_model_path, save_model, write_metadata

SPLIT = "split"


@dataclass
class Trained:
    pipeline: PipelineModel
    prepared: DataFrame
    slots: list[tuple[str, str, str]]

    @property
    def estimator(self):
        return self.pipeline.stages[-1]


def train(df: DataFrame, spec: FeatureSpec, estimator, key: str, seed: int, train_share: float = 0.8,
          label_stages: list | None = None) -> Trained:
    """Fit the preparation on all complete rows, split by a hash of ``key``, fit the
    estimator on the training rows, and return preparation + estimator as one model.

    The training rows are cached (memory, then disk) for the estimator's passes.
    """
    data = complete_rows(df, spec.columns)
    prep = fit_preparation(data, spec)
    stages = list(prep.stages)
    prepared = prep.transform(data)
    for st in label_stages or []:
        fitted = st.fit(prepared)
        stages.append(fitted)
        prepared = fitted.transform(prepared)
    prepared = prepared.withColumn(SPLIT, split_label(F.col(key), seed, train_share))
    training = prepared.filter(F.col(SPLIT) == "train").persist()
    try:
        model = estimator.fit(training)
    finally:
        training.unpersist()
    return Trained(PipelineModel(stages=stages + [model]), prepared, slot_names(prepared, spec))


def scored(trained: Trained) -> DataFrame:
    """All complete rows with the split tag and the estimator's outputs."""
    return trained.estimator.transform(trained.prepared)


def save(trained: Trained, root: str, spec: FeatureSpec | None = None) -> str:
    """Save preparation and estimator as one pipeline (the next version under ``root``),
    with a JSON side table of the feature roles and slot names next to it."""
    path = save_model(trained.pipeline, root)
    meta = {"pipeline": path, "slots": [list(s) for s in trained.slots], "estimator": type(trained.estimator).__name__}
    if spec is not None:
        meta.update({"numeric": spec.numeric, "categorical": spec.categorical, "label": spec.label})
    write_metadata(trained.prepared.sparkSession, f"{root}_metadata", meta)
    return path


def load(spark: SparkSession, root: str) -> PipelineModel | None:
    """The newest completely saved pipeline under ``root`` (None when there is none)."""
    path = latest_model_path(spark, root)
    return PipelineModel.load(path) if path else None


def _half_up(x: float, scale: int = 4) -> Decimal:
    return Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def equation(label: str, intercept: float, names: list[str], coefs: list[float], scale: int = 4) -> str:
    """'label = b0 + b1*x1 + ...' with half-up rounded numbers in plain decimal form."""
    text = f"{label} = {_half_up(intercept, scale):f}"
    for n, c in zip(names, coefs):
        text += f" + {_half_up(c, scale):f}*{n}"
    return text


def coefficient_table(spark: SparkSession, trained: Trained, with_errors: bool = True) -> DataFrame:
    """Column_Name, coefficient (+ std_Error, T_value, P_value, significance), intercept last."""
    lr = trained.estimator
    names = [s[0] for s in trained.slots] + ["intercept"]
    coefs = [float(c) for c in lr.coefficients] + [float(lr.intercept)]
    if not with_errors:
        schema = StructType([StructField("Column_Name", StringType()), StructField("coefficient", DoubleType())])
        return spark.createDataFrame(list(zip(names, coefs)), schema)
    summary = lr.summary
    rows = list(zip(names, coefs, [float(x) for x in summary.coefficientStandardErrors],
                    [float(x) for x in summary.tValues], [float(x) for x in summary.pValues]))
    schema = StructType([StructField(c, t) for c, t in [("Column_Name", StringType()), ("coefficient", DoubleType()),
                                                       ("std_Error", DoubleType()), ("T_value", DoubleType()), ("P_value", DoubleType())]])
    return spark.createDataFrame(rows, schema).withColumn("significance", significance(F.col("P_value")))


def importance_table(spark: SparkSession, trained: Trained) -> DataFrame:
    """Column_Name and importance per slot, paired by position."""
    imp = trained.estimator.featureImportances.toArray()
    schema = StructType([StructField("Column_Name", StringType()), StructField("importance", DoubleType())])
    return spark.createDataFrame([(s[0], float(v)) for s, v in zip(trained.slots, imp)], schema)


def probability_of(col: str, index: int = 1):
    return vector_to_array(F.col(col))[index]


def load_classifier(spark: SparkSession, path: str, df: DataFrame) -> tuple[PipelineModel, str, list[str]]:
    """A saved classification pipeline for ``df``: its stages without that of the label, the label column and the predictors.

    A path without such a model, or one whose predictors ``df`` lacks, is an error.
    """
    try:
        stages = PipelineModel.load(path).stages
    except Exception as error:
        raise ValueError(f"{path} holds no saved pipeline") from error
    encoder = next((s for s in stages if isinstance(s, StringIndexerModel) and s.isSet("inputCol")), None)
    if encoder is None or not isinstance(stages[-1], IndexToString):
        raise ValueError(f"the model in {path} gives no label texts")
    stages = [s for s in stages if s is not encoder]
    inputs = [c for s in stages[:-2] for c in (s.getInputCols() if s.isSet("inputCols") else [s.getInputCol()])]
    made = {c for s in stages[:-2] for c in (s.getOutputCols() if s.hasParam("outputCols") and s.isSet("outputCols") else [s.getOutputCol()])}
    predictors = [c for c in dict.fromkeys(inputs) if c not in made]
    if missing := [c for c in predictors + [encoder.getInputCol()] if c not in df.columns]:
        raise ValueError(f"the dataset lacks columns that the model in {path} reads: {missing}")
    return PipelineModel(stages=stages), encoder.getInputCol(), predictors


def fill_categories(df: DataFrame, path: str) -> DataFrame:
    """``df`` with nulls of the model's label column replaced by its predictions, and ``filled``, which says where.

    Rows with a null or NaN predictor, or a category that training didn't see, keep their null.
    """
    model, label, predictors = load_classifier(df.sparkSession, path, df)
    seen = F.lit(True)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for column, labels in zip(stage.getInputCols(), stage.labelsArray, strict=True):
                seen = seen & F.col(column).isin(list(labels))
    for column, kind in df.select(*predictors).dtypes:
        seen = seen & F.col(column).isNotNull() & (~F.isnan(column) if kind in ("double", "float") else F.lit(True))
    can_fill = F.coalesce(F.col(label).isNull() & seen, F.lit(False))
    predicted = model.transform(df.where(can_fill)).select(*(F.col(model.stages[-1].getOutputCol() if c == label else c).alias(c) for c in df.columns), F.lit(True).alias("filled"))
    return predicted.unionByName(df.where(~can_fill).withColumn("filled", F.lit(False)))


NODE = "tree int, node int, slot string, threshold double, left int, right int, prediction double, rule string, first_leaf int, last_leaf int"


def tree_nodes(trees: list, slots: list[str]) -> list[tuple]:
    """A row for each node of a forest, root first: test, children, prediction, path from the root, and the leaves below it."""
    rows = []

    def visit(tree: int, node, path: list[str], number: int, leaf: int) -> tuple[int, int]:
        """Next free node and leaf number."""
        at = len(rows)
        rows.append(None)
        rule = " and ".join(path)
        if node.subtreeDepth() == 0:
            rows[at] = (tree, number, None, None, None, None, node.prediction(), rule, leaf, leaf)
            return number + 1, leaf + 1
        split, name = node.split(), slots[node.split().featureIndex()]
        # A one-hot slot is 0 or 1, and its test may send either of them to the left.
        by_value = split.getClass().getSimpleName() == "ContinuousSplit"
        threshold = split.threshold() if by_value else 0.5
        sides = [f"{name} <= {threshold}", f"{name} > {threshold}"]
        turned = not by_value and 0.0 not in list(split.leftCategories())
        second, middle = visit(tree, node.leftChild(), [*path, sides[turned]], number + 1, leaf)
        after, end = visit(tree, node.rightChild(), [*path, sides[not turned]], second, middle)
        left, right = (second, number + 1) if turned else (number + 1, second)
        rows[at] = (tree, number, name, threshold, left, right, node.prediction(), rule, leaf, end - 1)
        return after, end

    for number, tree in enumerate(trees):
        visit(number, tree._java_obj.rootNode(), [], 0, 0)
    return rows


def forest_rules(model: PipelineModel, df: DataFrame, slots: list[str]) -> DataFrame:
    """Every node of a saved forest with the number of rows of ``df`` that reach it; the forest's depth bounds the table."""
    forest = model.stages[-1]
    leaves = forest.setLeafCol("__leaves").transform(PipelineModel(stages=model.stages[:-1]).transform(df))
    reached = leaves.select(F.posexplode(vector_to_array("__leaves")).alias("tree", "leaf")).groupBy("tree", F.col("leaf").cast("int").alias("leaf")).agg(F.count("*").alias("n"))
    nodes = df.sparkSession.createDataFrame(tree_nodes(forest.trees, slots), NODE)
    below = nodes.withColumn("leaf", F.explode(F.sequence("first_leaf", "last_leaf"))).join(reached, ["tree", "leaf"], "left")
    kept = [c for c in nodes.columns if not c.endswith("_leaf")]
    return below.groupBy(*kept).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
