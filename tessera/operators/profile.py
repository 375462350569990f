"""Profiling in as few passes as possible.

Every profile is one aggregate over all columns (or one unpivot followed by one
grouped aggregate), never a job per column.  Grouped aggregates combine map-side,
so a value held by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

from tessera.functions.dates import micros_text
from tessera.functions.numbers import round_half_up
from tessera.operators.facets import Facet, all_facets, invalid_cell


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _number(df: DataFrame, c: str) -> Column:
    """The column as double with NaN read as null."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x) if _is_float(df, c) else x


def unpivot_text(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """(column_name, value-as-text) rows for the chosen columns, one pass."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])).alias("s")
    ).select("s.*")


def value_frequency(df: DataFrame, column: str, top: int = 1000, facets: list[Facet] | None = None) -> DataFrame:
    """Most frequent non-null values: rank, value, n; ties by value (code point)."""
    src = df.filter(all_facets(df, facets)) if facets else df
    counts = src.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ordered = counts.orderBy(F.desc("n"), F.asc("value")).limit(top)
    # The window runs over at most ``top`` rows, after the ordered limit.
    w = Window.orderBy(F.desc("n"), F.asc("value"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "value", "n")


def min_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """Extremes of number and time columns (NaN and null ignored), one aggregate.

    Numbers go to (min_number, max_number); times to (min_text, max_text) written
    'yyyy-MM-dd HH:mm:ss.SSSSSS'.
    """
    aggs = []
    for c in columns:
        if isinstance(df.schema[c].dataType, (TimestampType, TimestampNTZType)):
            aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
        else:
            x = _number(df, c)
            aggs += [F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    row = df.agg(*aggs)
    parts = []
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        if isinstance(df.schema[c].dataType, (TimestampType, TimestampNTZType)):
            parts.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("min_number"),
                                  F.lit(None).cast("double").alias("max_number"), micros_text(lo).alias("min_text"),
                                  micros_text(hi).alias("max_text")))
        else:
            parts.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_number"), hi.alias("max_number"),
                                  F.lit(None).cast("string").alias("min_text"), F.lit(None).cast("string").alias("max_text")))
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def invalid_counts(df: DataFrame, table_name: str) -> DataFrame:
    """total and invalid (null, "" text, NaN) per column of one table, one aggregate."""
    aggs = [F.count("*").alias("__total")] + [F.count_if(invalid_cell(df, c)).alias(f"__bad_{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    parts = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("__total").alias("total"), F.col(f"__bad_{i}").cast("bigint").alias("invalid"))
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def value_kind(c: Column) -> Column:
    """Kind of a text value: 'Null/Invalid', 'String' (no digit), 'Numbers' (digits with
    an optional '.digits'), else 'AlphaNumeric' ('-3.5' and ' 77 ' included)."""
    return (
        F.when(c.isNull(), "Null/Invalid")
        .when(~c.rlike("[0-9]"), "String")
        .when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), "Numbers")
        .otherwise("AlphaNumeric")
    )


def kind_frequency(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(value_kind(F.col(column)).alias("kind")).agg(F.count("*").alias("n"))


def length_profile(df: DataFrame, column: str) -> DataFrame:
    """Text-length statistics over non-null values in code points, one aggregate.

    The median is exact: Spark's percentile keeps a count per distinct length,
    which stays small however many rows there are.
    """
    n = F.char_length(F.col(column))
    return df.filter(F.col(column).isNotNull()).select(n.alias("len")).agg(
        F.count("len").alias("count"),
        F.count_if(F.col("len") == 0).cast("bigint").alias("zeros"),
        F.min("len").cast("int").alias("min"),
        F.max("len").cast("int").alias("max"),
        (F.max("len") - F.min("len")).cast("int").alias("range"),
        F.sum("len").cast("bigint").alias("sum"),
        F.avg("len").alias("mean"),
        F.var_samp("len").alias("variance"),
        F.stddev_samp("len").alias("stddev"),
        F.percentile(F.col("len").cast("double"), F.lit(0.5)).alias("median"),
    )


def column_profile(df: DataFrame, numeric_order: tuple[str, ...] = ()) -> DataFrame:
    """Per column: rows, nulls, blanks, distinct, top value and count, min and max (as text).

    One unpivot and one (column, value) count feed a second small aggregate per
    column.  Columns in ``numeric_order`` (or of number type) order their values
    numerically, others by code point.
    """
    numeric = {c for c in df.columns if c in numeric_order or df.schema[c].dataType.simpleString() in ("bigint", "int", "double", "float")}
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                             (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
                    for c in df.columns
                ]
            )
        ).alias("s")
    ).select("s.*")
    counts = cells.groupBy("column_name", "value", "num").agg(F.count("*").alias("cnt"))
    key = F.struct(F.col("num"), F.col("value"))
    top_key = F.struct(-F.col("cnt"), F.col("num"), F.col("value"))
    nn = F.col("value").isNotNull()
    prof = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(~nn, F.col("cnt")).otherwise(0)).alias("nulls"),
        F.sum(F.when(nn & (F.trim(F.regexp_replace("value", r"\s", " ")) == ""), F.col("cnt")).otherwise(0)).alias("blanks"),
        F.count_if(nn).cast("bigint").alias("distinct"),
        F.min_by(F.when(nn, F.col("value")), F.when(nn, top_key)).alias("top_value"),
        F.min_by(F.when(nn, F.col("cnt")), F.when(nn, top_key)).alias("top_count"),
        F.min_by(F.when(nn, F.col("value")), F.when(nn, key)).alias("min_value"),
        F.max_by(F.when(nn, F.col("value")), F.when(nn, key)).alias("max_value"),
    )
    return prof.select(
        "column_name", F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"), "distinct", "top_value",
        F.col("top_count").cast("bigint").alias("top_count"), "min_value", "max_value",
    )


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per value (null included) of every categorical column, one pass."""
    return unpivot_text(df, columns).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def category_cardinality(df: DataFrame, columns: list[str], default: int = 5) -> DataFrame:
    """Distinct non-null values per column and the largest of them; without columns, one row that only has the ``default``."""
    if not columns:
        return df.sparkSession.createDataFrame([(None, None, default)], "column_name string, n_distinct bigint, max_categories bigint")
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(columns)])
    biggest = F.greatest(*[F.col(f"__d{i}") for i in range(len(columns))]) if len(columns) > 1 else F.col("__d0")
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias("n_distinct")) for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*parts)).alias("s"), F.coalesce(biggest, F.lit(default)).cast("bigint").alias("max_categories")).select(
        "s.*", "max_categories"
    )


def numeric_summary(df: DataFrame, columns: list[str], scale: int = 4) -> DataFrame:
    """mean, sample stddev and variance, min, max, population skewness and excess
    kurtosis per column over its own non-null, non-NaN values; one aggregate."""
    stats = ["mean", "stddev", "min", "max", "skewness", "kurtosis", "variance"]
    fns = {
        "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max,
        "skewness": F.skewness, "kurtosis": F.kurtosis, "variance": F.var_samp,
    }
    aggs = [fns[s](_number(df, c)).alias(f"{c}__{s}") for c in columns for s in stats]
    row = df.agg(*aggs)
    parts = [
        F.struct(F.lit(c).alias("column_name"), *[round_half_up(F.col(f"{c}__{s}").cast("double"), scale).alias(s) for s in stats])
        for c in columns
    ]
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
