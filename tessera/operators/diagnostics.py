"""Model diagnostics and evaluation on scored rows (actual, fitted) as plain aggregates."""

from __future__ import annotations

import sys
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.session import checkpointed

# Ship this module's code with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def regression_metrics(scored: DataFrame, actual: str, fitted: str, predictors: int = 1, scale: int = 4) -> DataFrame:
    """n, rmse, mse, mae, r2, adjusted r2 and explained variance in one aggregate.

    Sums of squares around the mean come from population variances (Welford-style
    merges inside Spark's aggregate), so no second pass is needed:
    sum((a - mean a)^2) = n var(a); mean((f - mean a)^2) = var(f) + (mean f - mean a)^2.
    """
    res = F.col(actual) - F.col(fitted)
    agg = scored.agg(
        F.count("*").alias("n"),
        F.avg(res * res).alias("mse"),
        F.avg(F.abs(res)).alias("mae"),
        F.var_pop(actual).alias("__var_a"),
        F.var_pop(fitted).alias("__var_f"),
        F.avg(actual).alias("__mean_a"),
        F.avg(fitted).alias("__mean_f"),
    )
    r2 = 1 - F.try_divide("mse", "__var_a")
    adj = 1 - F.try_divide((1 - r2) * (F.col("n") - 1), F.col("n") - predictors - 1)
    explained = F.col("__var_f") + F.pow(F.col("__mean_f") - F.col("__mean_a"), 2)
    r = lambda c: F.round(c, scale)
    return agg.select(
        F.col("n").cast("bigint").alias("n"), r(F.sqrt("mse")).alias("rmse"), r(F.col("mse")).alias("mse"), r(F.col("mae")).alias("mae"),
        r(r2).alias("r2"), r(adj).alias("adj_r2"), r(explained).alias("explained_variance"),
    )


def residuals(scored: DataFrame, key: str, actual: str, fitted: str) -> DataFrame:
    return scored.select(key, F.col(fitted).alias("fitted"), (F.col(actual) - F.col(fitted)).alias("residual"))


def scale_location(scored: DataFrame, key: str, actual: str, fitted: str) -> DataFrame:
    """residual / sqrt(|actual|) (null for actual 0) and its root, against fitted."""
    std = F.when(F.col(actual) != 0, (F.col(actual) - F.col(fitted)) / F.sqrt(F.abs(actual)))
    return scored.select(key, F.col(fitted).alias("fitted"), std.alias("std_residual"), F.sqrt(F.abs(std)).alias("sqrt_abs_std_residual"))


def predicted_vs_actual(scored: DataFrame, key: str, split: str, actual: str, fitted: str) -> DataFrame:
    return scored.select(key, F.col(split).alias("split"), F.col(actual).alias("actual"), F.col(fitted).alias("predicted"))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, without a one-partition window.

    A range-partitioned sort puts consecutive ranges in consecutive partitions.
    Inside a partition, ``monotonically_increasing_id`` counts rows in sorted
    order; each partition's offset is the running sum of the sizes of the (few)
    partitions before it.  The sorted rows are checkpointed once, so the sizes
    and the numbering see the same partitions.
    """
    ranged = checkpointed(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33) + 1).alias("__local"),
    ))
    sizes = ranged.groupBy("__pid").agg(F.count("*").alias("__size"))
    # One row per partition: the running sum runs over a table of partition sizes.
    offsets = sizes.select("__pid", (F.sum("__size").over(Window.orderBy("__pid")) - F.col("__size")).alias("__offset"))
    return ranged.join(F.broadcast(offsets), "__pid").withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__pid", "__local", "__offset"
    )


def totals_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over all rows before each row in a total order, without a task that sees them all."""
    ranged = checkpointed(df.orderBy(*order).select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__place")))
    sizes = ranged.groupBy("__pid").agg(F.sum(value).alias("__size"))
    # One row per partition, as above.
    offsets = sizes.select("__pid", (F.sum("__size").over(Window.orderBy("__pid")) - F.col("__size")).alias("__offset"))
    inside = F.sum(value).over(Window.partitionBy("__pid").orderBy("__place")) - F.col(value)
    return ranged.join(F.broadcast(offsets), "__pid").withColumn(name, F.col("__offset") + inside).drop("__pid", "__place", "__offset")


@F.pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """Standard normal quantile (inverse CDF), vectorised over Arrow batches."""
    nd = NormalDist()
    return p.map(lambda x: None if x is None or not 0.0 < x < 1.0 else nd.inv_cdf(x))


def qq_points(scored: DataFrame, key: str, residual: str, scale: int = 5) -> DataFrame:
    """Normal Q-Q points: position i (residual order, ties by key), theoretical
    = Phi^-1((i - 0.5) / n), practical = (residual - mean) / sample sd."""
    stats = scored.agg(F.count("*").alias("n"), F.avg(residual).alias("m"), F.stddev_samp(residual).alias("s"))
    n, m, s = (stats.select(c).scalar() for c in ("n", "m", "s"))
    ranked = global_positions(scored.select(key, residual), [F.col(residual).asc(), F.col(key).asc()])
    return ranked.select(
        "position", key,
        F.round(normal_quantile((F.col("position") - 0.5) / n), scale).alias("theoretical"),
        F.round((F.col(residual) - m) / s, scale).alias("practical"),
    )


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, correct and accuracy of predicted labels."""
    agg = df.agg(F.count("*").alias("n"), F.count_if(F.col(label) == F.col(prediction)).cast("bigint").alias("correct"))
    return agg.select("n", "correct", F.try_divide("correct", "n").alias("accuracy"))


def significance(p: Column) -> Column:
    """'***' < 0.001, '**' < 0.01, '*' < 0.05, '.' < 0.1, else '-'."""
    return (
        F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").when(p < 0.1, ".").otherwise("-")
    )
