"""Session settings, durable materialization and scratch locations.

Intermediate results that several tables derive from are cut from their
lineage with a reliable ``checkpoint()`` into the shared folder that the
session names in ``spark.checkpoint.dir``; work tables written by jobs that
take only an input folder also live under that folder, one fresh sub-folder
per run, so a lost executor never loses them.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from .sources.files import delete_own

# Settings a production session should carry; tests and the command line use them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session.

    Read from the session; only a local-mode session (one machine) that names
    none gets a fresh scratch folder of its own.  On a cluster with none set
    this returns None.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())
    if d:
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir()
    return None


_open_stages = threading.local()


@contextmanager
def temporary_stage(spark: SparkSession) -> Iterator[None]:
    """Intermediate results made by ``materialize`` inside the block are deleted at its end.

    For jobs that write their results: a DataFrame that reads such a copy cannot be used
    after the block.
    """
    outer = getattr(_open_stages, "paths", None)
    _open_stages.paths = made = []
    try:
        yield
    finally:
        _open_stages.paths = outer
        for path in made:
            delete_own(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table in a fresh sub-folder of the checkpoint
    folder and read back: durable across lost executors, columnar, and pruned to the
    columns each later use needs.  On a cluster that names no such folder this fails:
    rows recomputed after a loss could get other keys.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    if getattr(_open_stages, "paths", None) is not None:
        _open_stages.paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for tables written by a job that was given no output location."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder, or pass an output location")
    return f"{base.rstrip('/')}/tallyhouse-work/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
