"""Session helpers: the shared work folder, stable job folders and reliable checkpoints.

Jobs that persist something (saved models, result tables, stream checkpoints) write
below the folder the cluster names in ``spark.checkpoint.dir``.  Only a single-machine
session may go without that setting; it gets a temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder; a cluster session without one is an error."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or _local_dirs.get(context.applicationId)
    if not path:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = _local_dirs[context.applicationId] = tempfile.mkdtemp(prefix="tessera-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def source_id(source: str) -> str:
    """Short id of an input folder; addresses with a scheme don't depend on the working directory."""
    address = source if re.match(r"\w+:", source) else os.path.abspath(source)
    return hashlib.sha1(address.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input folder.

    The same job over the same input always maps to the same place, so later runs
    and later versions of the library find saved models and earlier result rows.
    """
    return f"{shared_dir(spark).rstrip('/')}/tessera/{job}/{source_id(source)}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage (survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
