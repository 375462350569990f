"""Time-series jobs over the business series observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import forecast as fc
from tessera.operators import timeseries as ts
from tessera.session import checkpointed, job_dir
from tessera.sources.files import write_version
from tessera.sources.tables import read_table


def regular(spark: SparkSession, folder: str) -> DataFrame:
    return ts.regular_series(read_table(spark, folder, "series_points"))


def regularize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Observations summed per period with empty periods as zero."""
    return regular(spark, folder)


def series_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The next 12 periods after each series' last."""
    return ts.future_periods(regular(spark, folder), 12)


def series_ses(spark: SparkSession, folder: str) -> DataFrame:
    """Simple exponential smoothing (alpha 0.5) of each series."""
    return ts.simple_smoothing(regular(spark, folder), 0.5).select("series_name", "bucket", "y", "fitted", "level")


def series_holt(spark: SparkSession, folder: str) -> DataFrame:
    """Holt forecasts (alpha 0.5, beta 0.3) 12 periods ahead."""
    return ts.holt_forecast(regular(spark, folder), 0.5, 0.3, 12)


def series_differences(spark: SparkSession, folder: str) -> DataFrame:
    """First differences of each series."""
    return ts.differences(regular(spark, folder))


def series_lag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Autoregressive design rows: y with its three previous values."""
    return ts.lag_matrix(regular(spark, folder), 3)


def series_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample RMSE and R2 of simple exponential smoothing per series."""
    return ts.fit_metrics(ts.simple_smoothing(regular(spark, folder), 0.5))


def _written(spark: SparkSession, folder: str, name: str, forecasts: DataFrame) -> DataFrame:
    """Forecasts of all series written as a new version of one table."""
    path = write_version(forecasts, job_dir(spark, f"forecasts/{name}", folder))
    out = spark.read.parquet(path)
    return out.select("series_name", *[c for c in out.columns if c != "series_name"])


def forecast_holt_winters(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters per series with optimised smoothing and AICc-chosen season; 12 periods."""
    return _written(spark, folder, "holt_winters", fc.holt_winters(regular(spark, folder), 12))


def custom_holt_winters(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters with a fixed additive season and factors 0.5, 0.3 and 0.2; 12 periods."""
    out = fc.holt_winters(regular(spark, folder), 12, season="add", short_period=2, factors=(0.5, 0.3, 0.2))
    return out.select("series_name", "step", "bucket", "forecast")


def event_series(spark: SparkSession, folder: str) -> DataFrame:
    """Event values summed per minute and per year for each event type, without gaps."""
    events = read_table(spark, folder, "events").where("event_type is not null").withColumn("grain", F.explode(F.array(F.lit("minute"), F.lit("year"))))
    return ts.regular_series(events, "event_type", "grain", "ts", "value").withColumnRenamed("series_name", "event_type")


def forecast_sarima(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(0,1,1)s per series with 95% intervals; 12 periods."""
    return _written(spark, folder, "sarima", fc.sarima(regular(spark, folder), (1, 1, 1), (0, 1, 1), 12))


def forecast_auto_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Stepwise-chosen ARIMA per series with 95% intervals; 12 periods."""
    return _written(spark, folder, "auto_arima", fc.auto_arima(regular(spark, folder), 12))


def forecast_with_trend(spark: SparkSession, folder: str, order: tuple[int, int, int] = (1, 0, 0), seasonal: tuple[int, int, int] = (0, 0, 0), trend: bool = True) -> DataFrame:
    """ARIMA with a linear trend term per series of at least 5 periods, with 95% intervals; 12 periods.

    Forecasts are written with each series' coefficients and information criteria.
    """
    points = read_table(spark, folder, "series_points").where(F.col("grain").isin("hour", "day", "week", "month", "quarter")).distinct()
    series = ts.regular_series(points.withColumn("value", F.when(F.abs("value") < float("inf"), F.col("value"))).withColumn("row", F.monotonically_increasing_id()))
    long = series.groupBy("series_name", "grain").agg(F.count("*").alias("n")).where("n >= 5").select("series_name", "grain")
    out = _written(spark, folder, "arima_trend", fc.trend_arima(series.join(long, ["series_name", "grain"]), order, seasonal, trend))
    return out.select("series_name", "grain", "step", "bucket", "forecast", "lower", "upper")


def forecast_by_best_method(spark: SparkSession, folder: str, seasonal: bool = False, period: dict[str, int] | None = None) -> DataFrame:
    """How four methods forecast each series' last 12 periods, and which one is chosen; its forecasts of the next 12 are written.

    ``period`` maps grains to periods per season, and ``seasonal`` makes the automatic ARIMA search seasonal orders.
    """
    series = checkpointed(regular(spark, folder))
    compared = spark.read.parquet(write_version(fc.compare_methods(series, 12, seasonal, period), job_dir(spark, "forecasts/comparison", folder)))
    _written(spark, folder, "best_method", fc.forecast_chosen(series, compared, 12, seasonal, period))
    return compared.select("series_name", "method", "rmse", "chosen")


# ---- reference SQL (DuckDB dialect) for the jobs above, over the tables as views ----

_REGULAR_CTE = """
p AS (SELECT DISTINCT * FROM series_points WHERE observed_at IS NOT NULL),
b AS (SELECT series_name, grain,
             CASE grain WHEN 'hour' THEN date_trunc('hour', observed_at)::TIMESTAMP
                        WHEN 'day' THEN date_trunc('day', observed_at)::TIMESTAMP
                        WHEN 'week' THEN (CAST(observed_at AS DATE) + CAST((7 - dayofweek(observed_at)) % 7 AS INTEGER))::TIMESTAMP
                        WHEN 'month' THEN date_trunc('month', observed_at)::TIMESTAMP
                        WHEN 'quarter' THEN date_trunc('quarter', observed_at)::TIMESTAMP END AS bucket,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM p),
s AS (SELECT series_name, grain, bucket, sum(v) AS y FROM b GROUP BY ALL),
rg AS (SELECT series_name, grain, min(bucket) AS f, max(bucket) AS l FROM s GROUP BY ALL),
cal AS (SELECT series_name, grain, unnest(generate_series(f, l, CASE grain WHEN 'hour' THEN INTERVAL 1 HOUR
            WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH
            ELSE INTERVAL 3 MONTH END)) AS bucket FROM rg),
reg AS (SELECT cal.series_name, cal.grain, cal.bucket, coalesce(s.y, 0.0) AS y
        FROM cal LEFT JOIN s USING (series_name, grain, bucket)),
n AS (SELECT *, row_number() OVER (PARTITION BY series_name, grain ORDER BY bucket) AS t FROM reg)
"""

REGULAR_SERIES_SQL = "WITH" + _REGULAR_CTE + "SELECT series_name, grain, bucket, y FROM reg"

SERIES_DIFFERENCES_SQL = "WITH" + _REGULAR_CTE + """
SELECT series_name, bucket, y - lag(y) OVER (PARTITION BY series_name, grain ORDER BY bucket) AS diff FROM n QUALIFY t >= 2
"""

SERIES_LAG_MATRIX_SQL = "WITH" + _REGULAR_CTE + """
SELECT series_name, bucket, y, lag(y, 1) OVER w AS lag1, lag(y, 2) OVER w AS lag2, lag(y, 3) OVER w AS lag3
FROM n WINDOW w AS (PARTITION BY series_name, grain ORDER BY bucket) QUALIFY t >= 4
"""

_STEP_SQL = """CASE grain WHEN 'hour' THEN l + to_hours(h) WHEN 'day' THEN l + to_days(h) WHEN 'week' THEN l + to_days(7 * h)
                WHEN 'month' THEN l + to_months(h) ELSE l + to_months(3 * h) END"""

SERIES_FUTURE_DATES_SQL = "WITH" + _REGULAR_CTE + f"""
SELECT series_name, h::INT AS step, ({_STEP_SQL})::TIMESTAMP AS bucket FROM rg, range(1, 13) AS r(h)
"""

_SES_CTE = """,
ses AS (SELECT series_name, grain, t, bucket, y, y AS fitted, y AS level FROM n WHERE t = 1
        UNION ALL
        SELECT n.series_name, n.grain, n.t, n.bucket, n.y, ses.level, 0.5 * n.y + 0.5 * ses.level
        FROM ses JOIN n ON n.series_name = ses.series_name AND n.grain = ses.grain AND n.t = ses.t + 1)
"""

SERIES_SES_SQL = "WITH RECURSIVE" + _REGULAR_CTE + _SES_CTE + "SELECT series_name, bucket, y, fitted, level FROM ses"

SERIES_HOLT_SQL = "WITH RECURSIVE" + _REGULAR_CTE + """,
y2 AS (SELECT series_name, grain, coalesce(max(CASE WHEN t = 2 THEN y END) - max(CASE WHEN t = 1 THEN y END), 0.0) AS b1
       FROM n GROUP BY series_name, grain),
holt AS (SELECT n.series_name, n.grain, n.t, n.y AS level, y2.b1 AS trend FROM n JOIN y2 USING (series_name, grain) WHERE n.t = 1
         UNION ALL
         SELECT n.series_name, n.grain, n.t, 0.5 * n.y + 0.5 * (holt.level + holt.trend),
                0.3 * ((0.5 * n.y + 0.5 * (holt.level + holt.trend)) - holt.level) + 0.7 * holt.trend
         FROM holt JOIN n ON n.series_name = holt.series_name AND n.grain = holt.grain AND n.t = holt.t + 1),
last AS (SELECT holt.* FROM holt QUALIFY t = max(t) OVER (PARTITION BY series_name, grain))
SELECT last.series_name, h::INT AS step, (""" + _STEP_SQL + """)::TIMESTAMP AS bucket, level + h * trend AS forecast
FROM last JOIN rg USING (series_name, grain), range(1, 13) AS r(h)
"""

EVENT_SERIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL),
b AS (SELECT event_type, g AS grain, date_trunc(g, ts)::TIMESTAMP AS bucket, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
      FROM e, (VALUES ('minute'), ('year')) AS grains(g)),
s AS (SELECT event_type, grain, bucket, sum(v) AS y FROM b GROUP BY ALL),
cal AS (SELECT event_type, grain, unnest(generate_series(min(bucket), max(bucket), CASE grain WHEN 'minute' THEN INTERVAL 1 MINUTE ELSE INTERVAL 1 YEAR END)) AS bucket
        FROM s GROUP BY event_type, grain)
SELECT event_type, grain, bucket, coalesce(y, 0.0) AS y FROM cal LEFT JOIN s USING (event_type, grain, bucket)
"""

SERIES_FIT_METRICS_SQL = "WITH RECURSIVE" + _REGULAR_CTE + _SES_CTE + """
SELECT series_name, count_if(t >= 2)::BIGINT AS n,
       sqrt(avg(CASE WHEN t >= 2 THEN (y - fitted) ^ 2 END)) AS rmse,
       CASE WHEN count_if(t >= 2) > 0 AND var_pop(CASE WHEN t >= 2 THEN y END) > 0
            THEN 1 - sum(CASE WHEN t >= 2 THEN (y - fitted) ^ 2 END) / (var_pop(CASE WHEN t >= 2 THEN y END) * count_if(t >= 2)) END AS r2
FROM ses GROUP BY series_name, grain
"""
