"""Statistical tests: Pearson correlation matrix, chi-square independence, category indexes."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.operators.diagnostics import global_positions
from tessera.operators.features import complete_rows
from tessera.operators.profile import unpivot_text

# Ship this module's code with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation(a: str, b: str) -> Column:
    """Pearson's r; NaN if either column is constant."""
    spread = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(spread == 0, F.lit(float("nan"))).otherwise(F.try_divide(F.covar_pop(a, b), spread))


def pearson_matrix(df: DataFrame, columns: list[str], scale: int = 4) -> DataFrame:
    """r for every ordered pair (label first in ``columns``), diagonal 1.0, one aggregate
    over rows complete in all columns."""
    kept = complete_rows(df, columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    row = kept.agg(*[correlation(a, b).alias(f"{a}__{b}") for a, b in pairs])
    parts = []
    for a in columns:
        for b in columns:
            if a == b:
                r = F.lit(1.0)
            else:
                r = F.col(f"{a}__{b}") if (a, b) in pairs else F.col(f"{b}__{a}")
            parts.append(F.struct(F.lit(a).alias("row_name"), F.lit(b).alias("col_name"), F.round(r, scale).alias("r")))
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def _chi2_sf(x: float, k: float) -> float:
    """Upper tail of the chi-square distribution: Q(k/2, x/2), the regularised
    upper incomplete gamma function (series below a+1, continued fraction above)."""
    if x is None or k is None or k <= 0 or x != x:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - gln) * h


@F.pandas_udf(DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([_chi2_sf(s, d) for s, d in zip(stat, dof)], dtype=float)


def chi_square_tests(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Chi-square independence of each feature with the label over rows complete in all.

    One unpivot and one count per (feature, value, label) cell; the statistic is
    sum(O^2 / E) - n over observed cells (equal to the sum over all cells), with
    E = row total x column total / n.  Single-valued features are left out.
    """
    kept = complete_rows(df, [label] + features)
    cells = kept.select(
        F.col(label).cast("string").alias("__label"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])).alias("s"),
    ).select("s.feature", "s.value", "__label")
    obs = cells.groupBy("feature", "value", "__label").agg(F.count("*").alias("o"))
    # Totals are joined to the cells, so no task holds all cells of a feature.
    e = obs.join(obs.groupBy("feature", "value").agg(F.sum("o").alias("rt")), ["feature", "value"])
    e = e.join(obs.groupBy("feature", "__label").agg(F.sum("o").alias("ct")), ["feature", "__label"])
    share = F.col("o").cast("double") / F.col("rt") * F.col("o") / F.col("ct")
    agg = e.groupBy("feature").agg(
        ((F.sum(share) - 1) * F.sum("o")).alias("statistic"),
        ((F.count_distinct("value") - 1) * (F.count_distinct("__label") - 1)).cast("int").alias("dof"),
    )
    agg = agg.filter(F.col("dof") > 0)
    return agg.select("feature", "statistic", "dof", chi2_upper_tail(F.col("statistic"), F.col("dof").cast("double")).alias("p_value"))


def chi_square_select(tests: DataFrame, top: int = 2) -> DataFrame:
    """The ``top`` features by smallest p-value, then larger statistic, then name."""
    order = [F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc()]
    best = tests.orderBy(*order).limit(top)
    # Numbering runs over the ``top`` kept rows only.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature")


def string_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, non-null values ranked by rows descending then value; idx = rank - 1.

    Values are numbered in one range-partitioned sort over (column, count, value),
    so a column with very many distinct values is spread over many tasks; each
    column's first position comes from a table with one row per column.
    """
    counts = unpivot_text(df, columns).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    ranked = global_positions(counts, [F.col("column_name").asc(), F.col("n").desc(), F.col("value").asc()])
    firsts = ranked.groupBy("column_name").agg(F.min("position").alias("__first"))
    # One row per indexed column: the broadcast is bounded by the column list.
    return ranked.join(F.broadcast(firsts), "column_name").select(
        "column_name", "value", "n", (F.col("position") - F.col("__first")).cast("int").alias("idx"))
