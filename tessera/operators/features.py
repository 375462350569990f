"""Feature preparation: complete rows, category indexes, one-hot slots, vectors, splits.

The preparation is one MLlib ``Pipeline`` (multi-column ``StringIndexer`` ordered
by count then text, ``OneHotEncoder`` dropping the last category,
``VectorAssembler``); the fitted preparation and the estimator are saved together
as one ``PipelineModel``, so scoring never refits an index.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

FEATURES = "features"


@dataclass
class FeatureSpec:
    """Roles of a table's columns for a model."""

    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    label: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.categorical + self.numeric + ([self.label] if self.label else [])


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null (and no NaN in floating columns) among ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def index_col(c: str) -> str:
    return f"{c}__idx"


def onehot_col(c: str) -> str:
    return f"{c}__vec"


def preparation_stages(spec: FeatureSpec, output: str = FEATURES) -> list:
    """Indexer (count descending, ties by text), one-hot (last dropped), assembler."""
    stages = []
    cat = spec.categorical
    if cat:
        stages.append(StringIndexer(inputCols=cat, outputCols=[index_col(c) for c in cat], stringOrderType="frequencyDesc", handleInvalid="skip"))
        stages.append(OneHotEncoder(inputCols=[index_col(c) for c in cat], outputCols=[onehot_col(c) for c in cat], dropLast=True))
    stages.append(VectorAssembler(inputCols=[onehot_col(c) for c in cat] + spec.numeric, outputCol=output, handleInvalid="skip"))
    return stages


def fit_preparation(df: DataFrame, spec: FeatureSpec, output: str = FEATURES) -> PipelineModel:
    """Fitted stages; a category column with a single value gets no slot."""
    varied = df.agg(*(F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(c) for c in spec.categorical)).first() if spec.categorical else None
    used = replace(spec, categorical=[c for i, c in enumerate(spec.categorical) if varied[i]])
    return Pipeline(stages=preparation_stages(used, output)).fit(df)


def known_levels(fitted: DataFrame, columns: list[str]) -> Column:
    """Condition that the rows a model was fitted on hold each category of a row.

    A model has a slot for each level, so the lists are no longer than its vector.  Without fitted rows nothing is known.
    """
    levels = fitted.agg(*(F.collect_set(c).alias(c) for c in columns)).first()
    return functools.reduce(lambda a, b: a & b, (F.col(c).isin(levels[c]) for c in columns))


def slot_names(prepared: DataFrame, spec: FeatureSpec, output: str = FEATURES) -> list[tuple[str, str, str]]:
    """(name, source column, role) per vector slot, read from the assembler's metadata.

    One-hot slots are named column_value; numeric slots keep the column name.
    """
    attrs = prepared.schema[output].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    out = []
    for _, name in slots:
        for c in spec.categorical:
            prefix = onehot_col(c) + "_"
            if name.startswith(prefix):
                out.append((f"{c}_{name[len(prefix):]}", c, "one_hot"))
                break
        else:
            out.append((name, name, "numeric"))
    return out


def slot_table(spark: SparkSession, slots: list[tuple[str, str, str]]) -> DataFrame:
    schema = StructType([
        StructField("slot", IntegerType(), False), StructField("name", StringType(), False),
        StructField("source_column", StringType(), False), StructField("role", StringType(), False),
    ])
    return spark.createDataFrame([(i, n, s, r) for i, (n, s, r) in enumerate(slots)], schema)


def split_label(key: Column, seed: int, train_share: float = 0.8) -> Column:
    """'train' or 'test' from a hash of the row key and the seed.

    Depends only on the key, so reruns, other partitionings and added rows keep
    every existing assignment.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000))
    return F.when(bucket < int(round(train_share * 10_000)), "train").otherwise("test")
