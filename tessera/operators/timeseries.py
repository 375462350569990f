"""Regular time series from raw observations, and fixed-parameter smoothing.

Raw rows are summed per (series, period) first, with map-side combining, so a
series holding a large share of all rows costs no more than its periods.  After
that a series is bounded by its calendar (periods between its first and last
observation), not by the data volume: per-series work - windows over a series,
the smoothing recurrences in ``applyInPandas`` - handles calendars, never raw rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import add_periods, period_sequence, period_start

# Ship this module's code with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = "series_name"


def regular_series(points: DataFrame, series: str = SERIES, grain: str = "grain", ts: str = "observed_at", value: str = "value") -> DataFrame:
    """(series_name, grain, bucket, y): every period from a series' first to last
    observation, y = sum of its non-null, non-NaN values (0 for an empty period).

    Rows without a time are ignored and exactly repeated rows count once.
    """
    rows = points.filter(F.col(ts).isNotNull()).distinct()
    v = F.when(~F.isnan(F.col(value)), F.col(value))
    bucketed = rows.select(F.col(series).alias(SERIES), F.col(grain).alias("grain"), period_start(F.col(ts), F.col(grain)).alias("bucket"), v.alias("v"))
    sums = bucketed.groupBy(SERIES, "grain", "bucket").agg(F.sum("v").alias("__y"))
    ranges = sums.groupBy(SERIES, "grain").agg(F.min("bucket").alias("__first"), F.max("bucket").alias("__last"))
    calendar = ranges.select(SERIES, "grain", F.explode(period_sequence(F.col("__first"), F.col("__last"), F.col("grain"))).alias("bucket"))
    return calendar.join(sums, [SERIES, "grain", "bucket"], "left").select(SERIES, "grain", "bucket", F.coalesce(F.col("__y"), F.lit(0.0)).alias("y"))


def differences(regular: DataFrame) -> DataFrame:
    """y_t - y_{t-1} per series from the second period on (window per series)."""
    w = Window.partitionBy(SERIES, "grain").orderBy("bucket")
    return regular.select(SERIES, "bucket", (F.col("y") - F.lag("y").over(w)).alias("diff")).filter(F.col("diff").isNotNull())


def lag_matrix(regular: DataFrame, lags: int = 3) -> DataFrame:
    """y and its ``lags`` previous values per series from period lags+1 on."""
    w = Window.partitionBy(SERIES, "grain").orderBy("bucket")
    cols = [F.lag("y", k).over(w).alias(f"lag{k}") for k in range(1, lags + 1)]
    out = regular.select(SERIES, "bucket", "y", *cols, F.row_number().over(w).alias("__t"))
    return out.filter(F.col("__t") > lags).drop("__t")


def future_periods(regular: DataFrame, horizon: int = 12) -> DataFrame:
    """(series_name, step, bucket): the next ``horizon`` periods after each series' last."""
    last = regular.groupBy(SERIES, "grain").agg(F.max("bucket").alias("__last"))
    steps = last.select(SERIES, "grain", "__last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(SERIES, F.col("step").cast("int").alias("step"), add_periods(F.col("__last"), F.col("grain"), F.col("step")).alias("bucket"))


_SES_SCHEMA = "series_name string, grain string, t int, bucket timestamp_ntz, y double, fitted double, level double"


def _ses_group(alpha: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y = pdf["y"].to_numpy(dtype=float)
        level = np.empty_like(y)
        fitted = np.empty_like(y)
        for t in range(len(y)):
            if t == 0:
                level[0] = fitted[0] = y[0]
            else:
                fitted[t] = level[t - 1]
                level[t] = alpha * y[t] + (1 - alpha) * level[t - 1]
        return pd.DataFrame({"series_name": pdf[SERIES].to_numpy(), "grain": pdf["grain"].to_numpy(), "t": np.arange(1, len(y) + 1, dtype=np.int32),
                             "bucket": pdf["bucket"].to_numpy(), "y": y, "fitted": fitted, "level": level})
    return fn


def simple_smoothing(regular: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Simple exponential smoothing per series: level_1 = y_1, fitted_t = level_{t-1}."""
    return regular.select(SERIES, "grain", "bucket", "y").groupBy(SERIES, "grain").applyInPandas(_ses_group(alpha), _SES_SCHEMA)


_HOLT_SCHEMA = "series_name string, grain string, step int, forecast double"


def _holt_group(alpha: float, beta: float, horizon: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("bucket")["y"].to_numpy(dtype=float)
        level, trend = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0
        for t in range(1, len(y)):
            prev = level
            level = alpha * y[t] + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        steps = np.arange(1, horizon + 1)
        return pd.DataFrame({"series_name": pdf[SERIES].iloc[0], "grain": pdf["grain"].iloc[0], "step": steps.astype(np.int32),
                             "forecast": level + steps * trend})
    return fn


def holt_forecast(regular: DataFrame, alpha: float = 0.5, beta: float = 0.3, horizon: int = 12) -> DataFrame:
    """Holt linear-trend forecasts h = 1..horizon at the h-th period after the last."""
    fc = regular.select(SERIES, "grain", "bucket", "y").groupBy(SERIES, "grain").applyInPandas(_holt_group(alpha, beta, horizon), _HOLT_SCHEMA)
    last = regular.groupBy(SERIES, "grain").agg(F.max("bucket").alias("__last"))
    return fc.join(last, [SERIES, "grain"]).select(SERIES, "step", add_periods(F.col("__last"), F.col("grain"), F.col("step")).alias("bucket"), "forecast")


def fit_metrics(smoothed: DataFrame) -> DataFrame:
    """Per series over t >= 2: n, rmse and r2 of y against fitted (r2 null when undefined)."""
    later = F.col("t") >= 2
    err = F.when(later, F.pow(F.col("y") - F.col("fitted"), 2))
    agg = smoothed.groupBy(SERIES, "grain").agg(
        F.count_if(later).cast("bigint").alias("n"),
        F.sum(err).alias("__sse"),
        F.avg(err).alias("__mse"),
        F.var_pop(F.when(later, F.col("y"))).alias("__var"),
    )
    sst = F.col("__var") * F.col("n")
    return agg.select(
        SERIES, "n", F.sqrt("__mse").alias("rmse"),
        F.when((F.col("n") > 0) & (sst != 0), 1 - F.col("__sse") / sst).alias("r2"),
    )
