"""Facets: typed filter conditions that become one Spark ``Column``.

A facet never splices user text into SQL.  All active facets are AND-ed into one
``filter``, so Catalyst pushes the simple comparisons into the Parquet scan.
Each facet also serves as a condition for edits (see :mod:`tessera.operators.edits`).
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

from tessera.functions.dates import micros_text, wall_clock_instant


class Facet:
    column: str

    def condition(self, df: DataFrame) -> Column:
        raise NotImplementedError


@dataclass
class TextFacet(Facet):
    """Text match: mode 'is' / 'is_not' / 'contains' / 'starts' / 'ends' / 'regex'
    (negate with ``exclude``); case sensitive unless ``ignore_case``; ``trim``
    compares the value without outer white space."""

    column: str
    mode: str
    value: str
    exclude: bool = False
    ignore_case: bool = False
    trim: bool = False

    def condition(self, df: DataFrame) -> Column:
        c, v = F.col(self.column), F.lit(self.value)
        if self.trim:
            c = F.regexp_replace(c, r"^\s+|\s+$", "")
        plain = c
        if self.ignore_case:
            c, v = F.lower(c), F.lower(v)
        cond = {
            "is": lambda: c == v,
            "is_not": lambda: c != v,
            "contains": lambda: c.contains(v),
            "starts": lambda: c.startswith(v),
            "ends": lambda: c.endswith(v),
            "regex": lambda: plain.rlike(f"(?i){self.value}" if self.ignore_case else self.value),
        }[self.mode]()
        # A null test result counts as "no match"; left bare, the comparison can reach the scan.
        return ~F.coalesce(cond, F.lit(False)) if self.exclude else cond


@dataclass
class ValueFacet(Facet):
    """Column is one of the chosen values; the value 'null' stands for null."""

    column: str
    values: list = field(default_factory=list)

    def condition(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        real = [v for v in self.values if v != "null"]
        parts = []
        if real:
            parts.append(c.isin(real))
        if len(real) != len(self.values):
            parts.append(c.isNull())
        return functools.reduce(operator.or_, parts) if parts else F.lit(False)


@dataclass
class NumericFacet(Facet):
    """Number strictly between ``low`` and ``high`` (inclusive on request); null and NaN fail."""

    column: str
    low: float | None = None
    high: float | None = None
    inclusive: bool = False

    def condition(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        conds = [c.isNotNull()]
        if isinstance(df.schema[self.column].dataType, (DoubleType, FloatType)):
            conds.append(~F.isnan(c))
        if self.low is not None:
            conds.append(c >= self.low if self.inclusive else c > self.low)
        if self.high is not None:
            conds.append(c <= self.high if self.inclusive else c < self.high)
        return functools.reduce(operator.and_, conds)


@dataclass
class TimelineFacet(Facet):
    """Calendar date of the column strictly after ``after`` and strictly before ``before``.

    Written as a half-open range on the raw column so the scan can prune on it.
    """

    column: str
    after: dt.date | None = None
    before: dt.date | None = None

    def condition(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        # Midnight literals typed like the column, so the comparison is a plain range the scan can use.
        kind = "timestamp_ntz" if isinstance(df.schema[self.column].dataType, TimestampNTZType) else "timestamp"
        conds = [c.isNotNull()]
        if self.after is not None:
            conds.append(c >= F.lit(f"{self.after + dt.timedelta(days=1)} 00:00:00").cast(kind))
        if self.before is not None:
            conds.append(c < F.lit(f"{self.before} 00:00:00").cast(kind))
        return functools.reduce(operator.and_, conds)


@dataclass
class ValidityFacet(Facet):
    """Valid: not null, not "" and not NaN; ``invalid=True`` keeps the complement."""

    column: str
    invalid: bool = False

    def condition(self, df: DataFrame) -> Column:
        return invalid_cell(df, self.column) if self.invalid else ~invalid_cell(df, self.column)


@dataclass
class KindFacet(Facet):
    """The value's kind (see :func:`tessera.operators.profile.value_kind`) is among ``kinds``."""

    column: str
    kinds: list = field(default_factory=list)

    def condition(self, df: DataFrame) -> Column:
        from tessera.operators.profile import value_kind

        return value_kind(F.col(self.column)).isin(self.kinds)


FACET_TYPES = {
    "text": TextFacet,
    "value": ValueFacet,
    "numeric": NumericFacet,
    "timeline": TimelineFacet,
    "validity": ValidityFacet,
    "kind": KindFacet,
}


def facet_from_dict(spec: dict) -> Facet:
    """Build a facet from a plain mapping {'type': ..., 'column': ..., ...}."""
    spec = dict(spec)
    kind = spec.pop("type")
    for k in ("after", "before"):
        if isinstance(spec.get(k), str):
            spec[k] = dt.date.fromisoformat(spec[k])
    return FACET_TYPES[kind](**spec)


def invalid_cell(df: DataFrame, column: str) -> Column:
    """Null, "" for text, NaN for floating columns."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    cond = c.isNull()
    if dtype.simpleString() == "string":
        cond = cond | (c == "")
    if isinstance(dtype, (DoubleType, FloatType)):
        cond = cond | F.isnan(c)
    return cond


def all_facets(df: DataFrame, facets: list[Facet], except_column: str | None = None) -> Column:
    """AND of every facet, optionally leaving out the facets on one column."""
    conds = [f.condition(df) for f in facets if f.column != except_column]
    return functools.reduce(operator.and_, conds) if conds else F.lit(True)


def apply_facets(df: DataFrame, facets: list[Facet]) -> DataFrame:
    """Rows that satisfy every facet."""
    return df.filter(all_facets(df, facets))


def facet_value_counts(df: DataFrame, facets: list[Facet], columns: list[str]) -> DataFrame:
    """For each facet column and each of its values (null included) in the whole
    table: rows with that value passing every facet except the column's own.

    One pass: a flag per column says whether a row passes the other facets, the
    columns are unpivoted, and one aggregate counts the flags (0 when none pass).
    """
    flags = {f"__pass_{i}": all_facets(df, facets, except_column=c) for i, c in enumerate(columns)}
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("facet_column"), F.col(c).cast("string").alias("value"), flags[f"__pass_{i}"].alias("ok"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.groupBy("facet_column", "value").agg(F.count_if(F.col("ok")).cast("bigint").alias("n"))


def _time_order(df: DataFrame, column: str) -> Column:
    """Microseconds of a time column for ordering, independent of the session time zone."""
    c = F.col(column)
    instant = wall_clock_instant(c) if isinstance(df.schema[column].dataType, TimestampNTZType) else c
    return F.unix_micros(instant).cast("double")


def facet_refresh(df: DataFrame, facets: list[Facet]) -> DataFrame:
    """Refresh every facet against the rows passing all *other* facets, in one pass.

    Long result (facet_column, facet, item, value, n): value facets give a count
    per value (zero where none pass); numeric and timeline facets give 'min' and
    'max' (as text) of non-null, non-NaN values; validity facets give 'valid'
    and 'invalid' counts.  One boolean per facet column marks rows passing the
    other facets, and a single unpivot feeds one grouped aggregate.
    """
    parts = []
    for f in facets:
        ok = all_facets(df, facets, except_column=f.column)
        c = F.col(f.column)
        kind = type(f).__name__
        if isinstance(f, (NumericFacet, TimelineFacet)):
            usable = c.isNotNull()
            if isinstance(df.schema[f.column].dataType, (DoubleType, FloatType)):
                usable = usable & ~F.isnan(c)
            parts.append(F.struct(F.lit(f.column).alias("facet_column"), F.lit(kind).alias("facet"),
                                  F.lit("range").alias("item"),
                                  F.when(ok & usable, c.cast("string") if isinstance(f, NumericFacet) else micros_text(c)).alias("value"),
                                  F.when(ok & usable, c.cast("double") if isinstance(f, NumericFacet) else _time_order(df, f.column)).alias("num"),
                                  ok.alias("ok")))
        elif isinstance(f, ValidityFacet):
            parts.append(F.struct(F.lit(f.column).alias("facet_column"), F.lit(kind).alias("facet"),
                                  F.when(invalid_cell(df, f.column), "invalid").otherwise("valid").alias("item"),
                                  F.lit(None).cast("string").alias("value"), F.lit(None).cast("double").alias("num"), ok.alias("ok")))
        else:
            parts.append(F.struct(F.lit(f.column).alias("facet_column"), F.lit(kind).alias("facet"),
                                  F.lit("count").alias("item"), c.cast("string").alias("value"), F.lit(None).cast("double").alias("num"),
                                  ok.alias("ok")))
    cells = df.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
    counts = cells.filter(F.col("item") != "range").groupBy("facet_column", "facet", "item", "value").agg(
        F.count_if(F.col("ok")).cast("bigint").alias("n"))
    ranges = cells.filter(F.col("item") == "range").groupBy("facet_column", "facet").agg(
        F.min_by("value", "num").alias("lo"), F.max_by("value", "num").alias("hi"), F.count_if(F.col("ok")).cast("bigint").alias("n"))
    bounds = ranges.select("facet_column", "facet", F.explode(F.array(
        F.struct(F.lit("min").alias("item"), F.col("lo").alias("value")), F.struct(F.lit("max").alias("item"), F.col("hi").alias("value")))).alias("b"), "n")
    return counts.unionByName(bounds.select("facet_column", "facet", "b.item", "b.value", "n"))
