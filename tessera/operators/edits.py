"""Cell edits as ``when`` expressions: one projection, no row movement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.facets import Facet, all_facets

NULL_TARGET = "(NULL)"


def _where(df: DataFrame, facets: list[Facet] | None) -> Column:
    return all_facets(df, facets) if facets else F.lit(True)


def edit_cell(df: DataFrame, key: str, key_value, column: str, old, new) -> DataFrame:
    """Set one cell, found by its row key, when it still holds ``old`` (or null or "")."""
    c = F.col(column)
    hit = (F.col(key) == F.lit(key_value)) & ((c == F.lit(old)) | c.isNull() | (c == ""))
    return df.withColumn(column, F.when(F.coalesce(hit, F.lit(False)), F.lit(new)).otherwise(c))


def edit_all(df: DataFrame, column: str, old, new, facets: list[Facet] | None = None) -> DataFrame:
    """Replace every ``old`` by ``new``; ``'(NULL)'`` targets null and "" cells.

    With facets, only rows where all facets hold are edited.
    """
    c = F.col(column)
    target = (c.isNull() | (c == "")) if old == NULL_TARGET else (c == F.lit(old))
    hit = F.coalesce(target & _where(df, facets), F.lit(False))
    return df.withColumn(column, F.when(hit, F.lit(new)).otherwise(c))


def apply_where(df: DataFrame, columns: list[str], fn: Callable[[Column], Column], facets: list[Facet] | None = None) -> DataFrame:
    """Apply a one-argument function to columns only where the facets hold."""
    cond = F.coalesce(_where(df, facets), F.lit(False))
    return df.withColumns({c: F.when(cond, fn(F.col(c))).otherwise(F.col(c)) for c in columns})


def fill_null(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls with constants of each column's type (NaN is not null)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def replace_by_map(df: DataFrame, column: str, mapping: DataFrame, from_col: str = "value", to_col: str = "recommended") -> DataFrame:
    """Replace values found in a (value -> replacement) table; others and nulls stay.

    One join instead of a chain of per-cluster edits.
    """
    m = mapping.select(F.col(from_col).alias("__from"), F.col(to_col).alias("__to"))
    joined = df.join(m, F.col(column) == F.col("__from"), "left")
    return joined.withColumn(column, F.coalesce(F.col("__to"), F.col(column))).drop("__from", "__to")


def recode(c: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map values by a dictionary; other values become ``default`` (or stay when None)."""
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out.otherwise(F.lit(default) if default is not None else c)


def drop_rows(df: DataFrame, predicate: Column, column: str | None = None, keep_null: bool = True) -> DataFrame:
    """Drop rows matching ``predicate``; with ``keep_null``, rows whose ``column`` is
    null (or NaN for floating columns) are kept."""
    keep = ~F.coalesce(predicate, F.lit(False))
    if keep_null and column is not None:
        c = F.col(column)
        missing = c.isNull()
        if df.schema[column].dataType.simpleString() in ("double", "float"):
            missing = missing | F.isnan(c)
        keep = keep | missing
    return df.filter(keep)
