"""CSV import, safe column names and versioned Parquet tables.

A versioned table is a folder of numbered versions ``v=00000001``, ``v=00000002``...
A version counts once Spark's committer has written its ``_SUCCESS`` marker.  A
writer always takes a fresh number, so nothing is overwritten or deleted: a
reader keeps the version it reads, and a version left unfinished by a stopped
run is simply never read.  Saved models are versioned the same way.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_RE = re.compile(r"^v=(\d{8})$")


def sanitize_name(name: str) -> str:
    """Safe column name: trim; when a space remains, spaces and dots become '_' and
    the characters ( ) { } = tab and newline are removed."""
    name = name.strip()
    if " " in name:
        name = name.replace(" ", "_").replace(".", "_")
        name = re.sub(r"[(){}=\t\n]", "", name)
    return name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`sanitize_name`; clashing results get ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    names = []
    for raw in df.columns:
        name = sanitize_name(raw)
        if name in seen:
            seen[name] += 1
            name = f"{name}_{seen[name]}"
        else:
            seen[name] = 1
        names.append(name)
    return df.toDF(*names)


# Marks a quoted empty field while reading, so it stays apart from an unquoted one.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row and every column as text.

    Quoted fields may hold separators, doubled quotes and line breaks.  An empty
    unquoted field is null, a quoted empty field is the empty string.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row and inferred column types (small word lists)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for any cluster URI (HDFS, object stores, local)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder ([] when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        m = _VERSION_RE.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def all_versions(spark: SparkSession, root: str) -> list[int]:
    """Every version number under ``root``, finished or not."""
    return sorted(int(m.group(1)) for m in (_VERSION_RE.match(n) for n in list_names(spark, root)) if m)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest finished version of a versioned table, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path.

    The input may be the current version itself: the write goes to a new folder.
    """
    spark = df.sparkSession
    versions = all_versions(spark, root)
    path = version_path(root, (versions[-1] if versions else 0) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a version that the caller has written in the same run, and that nothing else reads."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def save_model(model, root: str) -> str:
    """Save an MLlib model or pipeline as the next version under ``root``; return its path."""
    spark = SparkSession.getActiveSession()
    versions = all_versions(spark, root)
    path = version_path(root, (versions[-1] if versions else 0) + 1)
    model.write().save(path)
    return path


def latest_model_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completely saved model version under ``root`` (None when there is none)."""
    for v in reversed(all_versions(spark, root)):
        path = version_path(root, v)
        if "_SUCCESS" in list_names(spark, f"{path}/metadata"):
            return path
    return None


def import_csv(spark: SparkSession, csv_path: str, dataset_name: str, out_root: str) -> DataFrame:
    """Import a CSV file as an all-text Parquet dataset with safe column names.

    The result replaces an earlier import of the same name by becoming the
    dataset's next version under ``out_root/dataset_name``.
    """
    df = sanitize_columns(read_csv_text(spark, csv_path))
    path = write_version(df, f"{out_root.rstrip('/')}/{dataset_name}")
    return spark.read.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Parquet by default; a path ending in .csv is read as all-text CSV with safe names."""
    if path.lower().endswith(".csv"):
        return sanitize_columns(read_csv_text(spark, path))
    return spark.read.parquet(path)


def write_metadata(spark: SparkSession, root: str, metadata: dict) -> str:
    """A one-row JSON side table describing a run (paths, column roles, parameters), as a new version."""
    import json

    return write_version(spark.createDataFrame([(json.dumps(metadata, sort_keys=True, default=str),)], "metadata string").coalesce(1), root)
