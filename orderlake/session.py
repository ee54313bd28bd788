"""Locations for intermediate and published data of a run.

Jobs that need somewhere to write (zones, result stores, stream state) place
it under the shared folder the session names in ``spark.checkpoint.dir``, so
every executor sees the same files and a lost executor loses nothing.  The
setting is read from the session and never changed here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder to write intermediate data to."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, as configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/orderlake/{label}-{uuid.uuid4().hex[:12]}"
