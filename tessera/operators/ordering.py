"""Sorting, ranges of sorted rows, limits and set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def sort_keys(df: DataFrame, order: list[tuple[str, str]]) -> list[Column]:
    """Sort columns for [(column, 'asc'|'desc')]; null and NaN always sort last."""
    keys = []
    for name, direction in order:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        keys.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return keys


def sorted_range(df: DataFrame, order: list[tuple[str, str]], first: int, last: int) -> DataFrame:
    """Rows at 1-based positions ``first``..``last`` of the sorted table, with ``position``.

    Planned as a top-``last`` per partition (TakeOrderedAndProject with an offset),
    so the whole table is never sorted; ``order`` must be a total order.
    """
    keys = sort_keys(df, order)
    page = df.orderBy(*keys).offset(first - 1).limit(last - first + 1)
    # Numbering runs over the returned page only.
    w = Window.orderBy(*keys)
    return page.withColumn("position", (F.row_number().over(w) + (first - 1)).cast("int"))


def limit_rows(df: DataFrame, n: int, order: list[tuple[str, str]]) -> DataFrame:
    """First ``n`` rows in a stated order (repeatable, unlike a bare limit)."""
    return df.orderBy(*sort_keys(df, order)).limit(n)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.exceptAll(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all columns compared, null equal to null)."""
    return df.distinct()
