"""Shuffles of very many small rows, packed by destination.

A task sorts its rows into buckets and sends one compressed Arrow batch to each.  Spark moves the
batches and groups them by bucket; a bucket's rows then are columns of numbers and strings for
vectorised code.  The session's shuffle partitions say how many buckets there are, so they also bound
what a task holds at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED = "bucket int, packed binary"
OPTIONS = {"compression": "zstd"}


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(rows: pa.RecordBatch | pa.Table, bucket: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket that rows go to; they keep their order."""
    order = np.argsort(bucket, kind="stable")
    table = pa.Table.from_batches([rows]) if isinstance(rows, pa.RecordBatch) else rows
    table = table.take(pa.array(order)).combine_chunks()
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = []
    for start, end in zip(starts, [*starts[1:], len(order)], strict=False):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(**OPTIONS)) as stream:
            stream.write_table(table.slice(start, end - start))
        parts.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())], names=["bucket", "packed"])


def for_each_bucket(packed: DataFrame, change: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``change`` makes of all rows of each bucket."""

    def run(group: pa.Table) -> pa.Table:
        return change(pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in group["packed"]))

    return packed.groupBy("bucket").applyInArrow(run, schema)
