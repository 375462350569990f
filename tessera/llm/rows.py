"""Decisions on whole rows, without moving the rows for them.

Operators decide on narrow tables; ``row_id`` ties a decision to its row, whatever its key is worth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_id(df: DataFrame, key: str) -> Column:
    """The key and a hash of all columns; only fully repeated rows share it."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(*df.columns).alias("print"))


def repeat_rows(df: DataFrame, key: str, copies: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` as often as ``copies`` (id, copies) says; rows not named there go."""
    decided = copies.select(F.col("id").alias("__id"), F.col("copies").alias("__copies"))
    rows = df.withColumn("__id", row_id(df, key)).dropDuplicates(["__id"])
    times = F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int")))
    return rows.join(decided, "__id").select(*df.columns, times.alias("__copy")).drop("__copy")


def map_column(df: DataFrame, column: str, name: str, kind: str, change: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``column`` replaced by ``name``, what ``change`` makes of each batch of it.

    All other columns stay, but one that is already called ``name`` makes way for the new one.
    """
    others = [c for c in df.columns if c not in (column, name)]
    rows = df.select(*others, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], change(b.column(len(others)))], names=[*others, name])

    return rows.mapInArrow(run, rows.drop(column).withColumn(name, F.lit(None).cast(kind)).schema)
