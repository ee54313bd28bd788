"""Continuous ingest of landing CSV files into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import LANDING_TEXT_SCHEMA
from orderlake.sources.landing import csv_options, keep_empty_text

RAW_PARTITION = "order_date"


def landing_stream(
    spark: SparkSession,
    landing_path: str,
    max_files_per_trigger: int | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """New landing CSV files under ``landing_path`` as a stream of text rows.

    Files are read by header with the fixed seven-column text schema, quoted
    multi-line fields intact, plus ``_source_file`` from the scan metadata.
    Empty fields read as NULL unless ``keep_empty`` keeps quoted empty text.
    """
    reader = csv_options(spark.readStream.schema(LANDING_TEXT_SCHEMA), True, keep_empty).option("enforceSchema", False)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(landing_path).withColumn("_source_file", F.col("_metadata.file_path"))
    return keep_empty_text(rows, LANDING_TEXT_SCHEMA.fieldNames()) if keep_empty else rows


def start_ingest(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending new landing files to the raw zone, partitioned by
    order_date.

    Each micro-batch stamps its rows with the batch's load time and brings rows of one
    date together, so it leaves one file per date; only dates too large for one task are
    shared by several.  The Parquet
    file sink commits each batch in its own log, so readers of ``raw_path``
    see every file's rows exactly once, even across failures.
    """
    rows = landing_stream(spark, landing_path, max_files_per_trigger).withColumn("_ingested_at", F.current_timestamp())
    rows = rows.select(*LANDING_TEXT_SCHEMA.fieldNames(), "_ingested_at", "_source_file")
    writer = (
        rows.hint("rebalance", RAW_PARTITION)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(RAW_PARTITION)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(raw_path)
