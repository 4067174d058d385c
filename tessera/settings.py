"""Run-wide settings: the default run date and where job state may live."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# The run date used when a caller does not pass one; loads stamp it on every row.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Longest string any warehouse column may hold.
MAX_STRING_LENGTH = 50


def as_of_date(as_of: _dt.datetime | _dt.date) -> _dt.date:
    """The calendar date of a run timestamp."""
    return as_of.date() if isinstance(as_of, _dt.datetime) else as_of


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder under the system temporary directory,
    which is safe there because driver and executors share one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tessera/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable place to write."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python can open a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
