"""Wrangling recipes: ordered steps replayed as one lazy Spark plan.

A recipe is a list of ``{"verb": name, ...params}`` mappings.  Every verb is a
function ``DataFrame -> DataFrame`` from the registry below; a recipe with an
unknown verb or a missing column is rejected before any job runs.  Replaying a
recipe folds the steps into one logical plan that Catalyst optimises as a whole;
undo is replaying one step fewer; only the result is written, as a new version.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions import dates, numbers, text
from tessera.operators import columns as cols
from tessera.operators import cluster, edits, ordering
from tessera.operators.facets import all_facets, apply_facets, facet_from_dict
from tessera.sources.files import read_current, write_version


def _each(fn: Callable) -> Callable:
    """Verb applying a Column -> Column function to ``columns`` in place."""
    def verb(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumns({c: fn(F.col(c)) for c in columns})
    return verb


def _parse_date(df: DataFrame, column: str, order: str = "DMY", output: str | None = None) -> DataFrame:
    return cols.place_after(df, column, {output or f"New_{column}": dates.parse_date(F.col(column), order)})


def _to_number(df: DataFrame, column: str, output: str, signs: str = "-", nan: bool = False) -> DataFrame:
    return cols.place_after(df, column, {output: numbers.number_from_text(F.col(column), signs, nan)})


def _drop_rows(df: DataFrame, facets: list[dict], keep_null: bool = True) -> DataFrame:
    fs = [facet_from_dict(f) for f in facets]
    column = fs[0].column if len(fs) == 1 else None
    return edits.drop_rows(df, all_facets(df, fs), column=column, keep_null=keep_null)


def _drop_where(df: DataFrame, expressions: list[str]) -> DataFrame:
    """Drop rows matching any of the SQL predicates (parsed by Spark, never evaluated as Python)."""
    cond = functools.reduce(lambda a, b: a | b, [F.coalesce(F.expr(e), F.lit(False)) for e in expressions])
    return df.filter(~cond)


def _to_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the chosen columns (default: every non-number column) to text."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() not in ("tinyint", "smallint", "int", "bigint", "float", "double")
                   and not f.dataType.simpleString().startswith("decimal")]
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def _limit(df: DataFrame, n: int, order: list) -> DataFrame:
    return ordering.limit_rows(df, n, [tuple(o) for o in order])


def _merge_spellings(df: DataFrame, column: str) -> DataFrame:
    """Values that share a word fingerprint become the most frequent of them."""
    return edits.replace_by_map(df, column, cluster.cluster_map(cluster.cluster_fingerprint(df, column))).select(*df.columns)


def _drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """Of rows that are equal in every column but ``key`` the one with the smallest key stays; null equals null, NaN equals NaN."""
    return df.groupBy(*(c for c in df.columns if c != key)).agg(F.min(key).alias(key)).select(*df.columns)


def _row_range(df: DataFrame, order: list, first: int, last: int) -> DataFrame:
    return ordering.sorted_range(df, [tuple(o) for o in order], first, last).select(*df.columns)


def _sql(df: DataFrame, statement: str, view: str = "dataset") -> DataFrame:
    return sql_step(df.sparkSession, df, statement, view)


_TEXT_FUNCTIONS = {
    "upper": F.upper, "lower": F.lower, "initcap": F.initcap, "reverse": F.reverse,
    "trim": F.trim, "ltrim": F.ltrim, "rtrim": F.rtrim, "abs": F.abs,
    "trim_ws": text.trim_ws, "collapse_ws": text.collapse_ws, "unquote": text.unquote,
}

# Verb registry: name -> function(df, **params).
VERBS: dict[str, Callable[..., DataFrame]] = {
    "select": lambda df, columns: df.select(*columns),
    "drop": lambda df, columns: df.drop(*columns),
    "rename": lambda df, column, new_name: df.withColumnRenamed(column, new_name),
    "duplicate": lambda df, column: cols.duplicate_column(df, column),
    "move": lambda df, column, position, anchor: cols.move_column(df, column, position, anchor),
    "cast": lambda df, column, type, order="DMY": cols.cast_column(df, column, type, order),
    "blank": lambda df, column, empty_text=False, keep_null=False: cols.blank_column(df, column, empty_text, keep_null),
    "nest": lambda df, columns, output, sep, prefix="", suffix="": df.withColumn(output, cols.nest_columns(columns, sep, prefix, suffix)),
    "unnest": lambda df, column, sep, parts, drop_source=False: cols.unnest_column(df, column, sep, parts, drop_source),
    "symbols": lambda df, columns, allow="": df.withColumns({c: text.replace_symbols(F.col(c), allow) for c in columns}),
    "replace": lambda df, column, pattern, replacement: df.withColumn(column, F.regexp_replace(column, pattern, replacement)),
    "left": lambda df, column, n: df.withColumn(column, F.substring(column, 1, n)),
    "split_at": lambda df, column, position: cols.split_at_position(df, column, position),
    "split_datetime": lambda df, column: cols.split_datetime(df, column),
    "parse_date": _parse_date,
    "to_number": _to_number,
    "fill_null": lambda df, values: edits.fill_null(df, values),
    "edit_cell": lambda df, key, key_value, column, old, new: edits.edit_cell(df, key, key_value, column, old, new),
    "edit_all": lambda df, column, old, new, facets=(): edits.edit_all(df, column, old, new, [facet_from_dict(f) for f in facets]),
    "apply": lambda df, function, columns, facets=(): edits.apply_where(df, columns, _TEXT_FUNCTIONS[function], [facet_from_dict(f) for f in facets]),
    "drop_rows": _drop_rows,
    "drop_nulls": lambda df, columns: df.dropna(subset=columns),
    "filter": lambda df, facets: apply_facets(df, [facet_from_dict(f) for f in facets]),
    "sort": lambda df, order: df.orderBy(*ordering.sort_keys(df, [tuple(o) for o in order])),
    "limit": _limit,
    "row_range": _row_range,
    "row_count": lambda df: df.agg(F.count("*").alias("rows")),
    "merge_spellings": _merge_spellings,
    "row_id": lambda df, output="__ID__": df.withColumn(output, F.monotonically_increasing_id()),
    "derive": lambda df, output, expression: df.withColumn(output, F.expr(expression)),
    "drop_where": _drop_where,
    "to_text": _to_text,
    "recode": lambda df, column, mapping, default=None: df.withColumn(column, edits.recode(F.col(column), mapping, default)),
    "distinct": lambda df: df.distinct(),
    "drop_repeats": _drop_repeats,
    "sql": _sql,
    **{name: _each(fn) for name, fn in _TEXT_FUNCTIONS.items()},
}

_COLUMN_PARAMS = ("column", "columns", "anchor", "key")


def validate_step(df: DataFrame, step: dict) -> None:
    """Reject an unknown verb or a column the dataset does not have."""
    verb = step.get("verb")
    if verb not in VERBS:
        raise ValueError(f"unknown verb: {verb!r}")
    for p in _COLUMN_PARAMS:
        names = step.get(p)
        if names is None:
            continue
        for name in [names] if isinstance(names, str) else names:
            if name not in df.columns:
                raise ValueError(f"step {verb!r}: unknown column {name!r}")


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    validate_step(df, step)
    params = {k: v for k, v in step.items() if k != "verb"}
    return VERBS[step["verb"]](df, **params)


def replay(df: DataFrame, steps: list[dict]) -> DataFrame:
    """Fold the steps into one lazy plan; every step is checked against the schema
    the previous steps produce, so a bad recipe fails before any job runs."""
    return functools.reduce(apply_step, steps, df)


def undo(df: DataFrame, steps: list[dict]) -> DataFrame:
    """The recipe's result without its last step."""
    return replay(df, steps[:-1])


# Texts, quoted names and comments, which stay as they are, or a name in braces.
QUOTED_OR_NAME = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\{(\w+)\}""", re.DOTALL)


def _temporary_view(spark: SparkSession, name: str) -> DataFrame | None:
    """The caller's own view of that name."""
    return spark.table(name) if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary else None


def sql_step(spark: SparkSession, df: DataFrame, statement: str, view: str = "dataset", others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a user's query over the dataset, named ``view`` (or ``{view}``), and ``others`` by their names.

    The statement is analysed as a subquery before anything runs: commands such as DROP and
    invalid queries raise ``ValueError``.  The caller's views of these names are there again afterwards.
    """
    views = {view: df, **(others or {})}
    before = {name: _temporary_view(spark, name) for name in views}
    for name, data in views.items():
        data.createOrReplaceTempView(name)
    statement = QUOTED_OR_NAME.sub(lambda m: m[1] if m[1] in views else m[0], statement)
    try:
        return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
    except Exception as exc:
        raise ValueError(f"invalid SQL step: {exc}") from exc
    finally:
        for name, own in before.items():
            if own is None:
                spark.catalog.dropTempView(name)
            else:
                own.createOrReplaceTempView(name)


def preview(df: DataFrame, key: str, limit: int = 1000) -> DataFrame:
    """First ``limit`` rows by ``key`` with their position and the full row count.

    The count is a scalar subquery over the whole result; the rows are a top-k.
    """
    total = df.select(F.count("*")).scalar()
    page = df.orderBy(F.col(key).asc_nulls_last()).limit(limit)
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return page.withColumn("position", F.row_number().over(w).cast("int")).withColumn("total_rows", total.cast("bigint"))


_RECIPE_SCHEMA = StructType([StructField("recipe", StringType(), False)])


def save_recipe(spark: SparkSession, root: str, steps: list[dict]) -> str:
    """Store the recipe as the next version of ``root`` (one JSON text row)."""
    return write_version(spark.createDataFrame([(json.dumps(steps),)], _RECIPE_SCHEMA).coalesce(1), root)


def load_recipe(spark: SparkSession, root: str) -> list[dict]:
    cur = read_current(spark, root)
    return [] if cur is None else json.loads(cur.first()["recipe"])


def run_recipe(spark: SparkSession, df: DataFrame, steps: list[dict], dataset_root: str) -> DataFrame:
    """Replay ``steps`` on ``df``, keep the recipe, write the final version, return it.

    The result goes to a new version folder, never over the input being read;
    rerunning after a stop writes the same final version again.
    """
    result = replay(df, steps)
    save_recipe(spark, f"{dataset_root}/recipe", steps)
    path = write_version(result, f"{dataset_root}/final")
    return spark.read.parquet(path)
