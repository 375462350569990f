"""Projections and schema operations: select, move, rename, cast, nest, unnest, split.

All are single ``select`` projections, so they fuse into one code-generated stage
with whatever follows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.functions import dates, numbers


def place_after(df: DataFrame, anchor: str, new_cols: dict[str, Column]) -> DataFrame:
    """Add ``new_cols`` right after ``anchor``, other columns in their order."""
    out = []
    for name in df.columns:
        if name in new_cols:
            continue
        out.append(F.col(name))
        if name == anchor:
            out.extend(c.alias(n) for n, c in new_cols.items())
    return df.select(*out)


def move_column(df: DataFrame, column: str, position: str, anchor: str) -> DataFrame:
    """Move ``column`` 'before' or 'after' ``anchor``."""
    rest = [c for c in df.columns if c != column]
    i = rest.index(anchor) + (1 if position == "after" else 0)
    return df.select(*rest[:i], column, *rest[i:])


def duplicate_column(df: DataFrame, column: str) -> DataFrame:
    """Copy ``column`` to ``<column>_copy`` placed right after it."""
    return place_after(df, column, {f"{column}_copy": F.col(column)})


def cast_column(df: DataFrame, column: str, type_name: str, date_order: str = "DMY") -> DataFrame:
    """Change a column's type without failing on a value.

    Dates and timestamps from text go through the date ladder of ``date_order``;
    other types use ``try_cast`` (null where the value does not convert).
    """
    c = F.col(column)
    if type_name == "date" and isinstance(df.schema[column].dataType, StringType):
        expr = dates.parse_date(c, date_order)
    elif type_name in ("timestamp", "timestamp_ntz") and isinstance(df.schema[column].dataType, StringType):
        expr = dates.parse_datetime(c, date_order).cast(type_name)
    elif type_name == "double" and isinstance(df.schema[column].dataType, StringType):
        expr = numbers.text_to_double(c)
    else:
        expr = c.try_cast(type_name)
    return df.withColumn(column, expr)


def blank_column(df: DataFrame, column: str, empty_text: bool = False, keep_null: bool = False) -> DataFrame:
    """Set every cell of ``column`` to null (or to "" when ``empty_text``, with ``keep_null`` only where it isn't null)."""
    value = F.lit("") if empty_text else F.lit(None).cast(df.schema[column].dataType)
    if keep_null:
        value = F.when(F.col(column).isNotNull(), value)
    return df.withColumn(column, value)


def nest_columns(columns: Iterable[str], sep: str, prefix: str = "", suffix: str = "") -> Column:
    """Join columns to one text; null parts are left out with their separator."""
    return F.concat(F.lit(prefix), F.concat_ws(sep, *[F.col(c) for c in columns]), F.lit(suffix))


def unnest_column(df: DataFrame, column: str, sep: str, parts: int, drop_source: bool = False) -> DataFrame:
    """Split ``column`` on the literal ``sep`` into ``parts`` columns placed after it.

    Missing pieces are null and pieces beyond ``parts`` are dropped; the number
    of output columns is a parameter, never read from the data.
    """
    pieces = F.split(F.col(column), _literal_regex(sep))
    new = {f"{column}_{i}": F.try_element_at(pieces, F.lit(i)) for i in range(1, parts + 1)}
    out = place_after(df, column, new)
    return out.drop(column) if drop_source else out


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def split_at_position(df: DataFrame, column: str, position: int) -> DataFrame:
    """``Col1_<c>`` = first ``position`` characters, ``Col2_<c>`` = the rest."""
    c = F.col(column)
    return place_after(
        df,
        column,
        {f"Col1_{column}": F.substring(c, 1, position), f"Col2_{column}": F.substring(c, position + 1, 1 << 30)},
    )


def split_datetime(df: DataFrame, column: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Date, 12-hour time text and Year_/Month_/Day_/Hours_/Minutes_/Seconds_ parts of a date-time."""
    src = df.schema[column].dataType
    ts = dates.parse_timestamp(F.col(column), pattern) if isinstance(src, StringType) else F.col(column)
    return df.withColumns(
        {
            f"date_{column}": F.to_date(ts),
            f"time_{column}": dates.time_12h(ts),
            f"Year_{column}": F.year(ts),
            f"Month_{column}": F.month(ts),
            f"Day_{column}": F.dayofmonth(ts),
            f"Hours_{column}": dates.hour_12h(ts).cast("string"),
            f"Minutes_{column}": F.minute(ts).cast("string"),
            f"Seconds_{column}": F.second(ts).cast("string"),
        }
    )


def transform_columns(df: DataFrame, mapping: dict[str, list[str]], scale: dict[str, float] | None = None) -> DataFrame:
    """Replace regression inputs in place by relationship transforms.

    ``mapping`` is {kind: [columns]} with kinds square, cube, quartic, sqrt,
    log10, exp; ``scale`` optionally divides a column before its transform.
    """
    scale = scale or {}
    exprs = {}
    for kind, cols in mapping.items():
        for c in cols:
            x = F.col(c).cast("double") / F.lit(scale[c]) if c in scale else F.col(c)
            exprs[c] = numbers.transform(kind, x)
    return df.withColumns(exprs)


def schema_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and SQL type name; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("type_name", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
