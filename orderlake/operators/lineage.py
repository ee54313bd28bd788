"""Tracing raw rows back to their landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table


def source_file_counts(raw: DataFrame) -> DataFrame:
    """Rows per source file with the first and last load time recorded.

    Counts and bounds are combined map-side, so a file holding a third of
    the rows adds one partial row per task to the shuffle.
    """
    return raw.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def source_file_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows traced to their landing files."""
    return source_file_counts(read_table(spark, tables_dir, "raw_orders"))


# DuckDB SQL stating source_file_counts over raw_orders.
SOURCE_FILE_COUNTS_SQL = (
    "SELECT _source_file, CAST(count(*) AS BIGINT) AS rows, min(_ingested_at) AS first_ingested_at, "
    "max(_ingested_at) AS last_ingested_at FROM raw_orders GROUP BY _source_file"
)
