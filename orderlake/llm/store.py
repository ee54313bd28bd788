"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_run_root


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet under the shared folder and read them back.

    What follows starts from files every executor can reach: it neither
    repeats the work before it nor loses any when an executor goes."""
    path = new_run_root(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Generations:
    """A table that is written again and again, each time from the one before.

    Every write goes to a new folder. Only when it is complete are the files of the one
    before removed, so a lost executor never leaves a round without its input."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._root, self._written = spark, new_run_root(spark, label), []

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back; what was written before must no longer be needed."""
        path = f"{self._root}/{len(self._written)}"
        rows.write.parquet(path)
        if self._written:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._written[-1])
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._written.append(path)
        return self._spark.read.schema(rows.schema).parquet(path)
