"""Merging the small files that frequent loads leave in a partitioned zone.

Partitions with many small files are first copied, merged, to a hidden folder inside the zone. Only when that copy
is complete do its partitions replace those of the zone. A run that is stopped earlier has changed
nothing; one that is stopped while partitions are being replaced is finished by the next run, which finds the
complete copy and puts it in place again. Nothing else may write to the zone until then.

Run as a module after a series of loads::

    python -m orderlake.sources.compaction --zone s3a://bucket/retail/raw
"""

from __future__ import annotations

import argparse
import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.zones import folders_in, path_exists, remove_own_folder, text_partition_schema

SMALL_FILE_BYTES = 64 << 20
ONE_FILE_BYTES = 128 << 20
MERGED_FILE_BYTES = 256 << 20
WORK_FOLDER = "_merging"


def partition_files(spark: SparkSession, zone: str, schema: StructType, key: str) -> DataFrame:
    """key, rows, files and bytes of every partition. No column is read: rows come from the files' footers."""
    data = spark.read.schema(schema).parquet(zone)
    files = data.groupBy(key, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).count()
    return files.groupBy(key).agg(F.sum("count").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _replace_partitions(copy: DataFrame, zone: str, key: str) -> None:
    """Put the copy's partitions in place of the zone's; each of its files stays one file."""
    whole = copy.repartition(key, F.col("_metadata.file_path"))
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(zone)


def finish_merging(spark: SparkSession, zone: str, schema: StructType, key: str = "order_date") -> int:
    """Put complete copies of stopped runs in place; return how many there were.

    Copies that were never completed are ignored: the zone still holds all their rows."""
    finished = 0
    for run in folders_in(spark, f"{zone}/{WORK_FOLDER}"):
        if path_exists(spark, f"{run}/copy/_SUCCESS") and not path_exists(spark, f"{run}/done"):
            _replace_partitions(spark.read.schema(schema).parquet(f"{run}/copy"), zone, key)
            spark.range(0).write.parquet(f"{run}/done")
            finished += 1
    return finished


def merge_small_files(spark: SparkSession, zone: str, key: str = "order_date", schema: StructType | None = None) -> DataFrame:
    """Merge the files of each partition of ``zone`` that has several small ones.

    Returns the partition's key, its rows, and its number of files before and after. Up to ``ONE_FILE_BYTES`` a partition becomes
    one file; larger ones are merged while their files average less than ``SMALL_FILE_BYTES``, and may keep several.
    Other partitions keep their files, so a second run changes nothing. No row changes. Without ``schema``, ``key`` is read as text."""
    zone = zone.rstrip("/")
    schema = schema or text_partition_schema(spark, zone, [key])
    finish_merging(spark, zone, schema, key)
    before = partition_files(spark, zone, schema, key).withColumnRenamed("files", "files_before")
    before = spark.createDataFrame(before.collect(), before.schema)  # the scan can't be repeated once files have gone
    small = (F.col("bytes") <= ONE_FILE_BYTES) | (F.col("bytes") / F.col("files_before") < SMALL_FILE_BYTES)
    merged = before.where((F.col("files_before") > 1) & small)
    pieces = merged.select(F.col(key).alias("merged"), F.ceil(F.col("bytes") / MERGED_FILE_BYTES).alias("pieces"))
    keys = [row["merged"] for row in pieces.collect()]
    if keys:
        run = f"{zone}/{WORK_FOLDER}/{uuid.uuid4().hex}"
        chosen = F.col(key).isin([k for k in keys if k is not None])
        rows = spark.read.schema(schema).parquet(zone).where(chosen | F.col(key).isNull() if None in keys else chosen)
        rows = rows.withColumn("spread", F.xxhash64(*schema.fieldNames())).join(F.broadcast(pieces), F.col(key).eqNullSafe(F.col("merged")))
        whole = rows.repartition(key, F.pmod("spread", "pieces")).select(schema.fieldNames())
        whole.write.partitionBy(key).parquet(f"{run}/copy")
        _replace_partitions(spark.read.schema(schema).parquet(f"{run}/copy"), zone, key)
        spark.range(0).write.parquet(f"{run}/done")
        remove_own_folder(spark, run)
    after = partition_files(spark, zone, schema, key).select(F.col(key).alias("same"), F.col("files").alias("files_after"))
    return before.join(after, F.col(key).eqNullSafe(F.col("same"))).select(key, "rows", "files_before", "files_after")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Merge the small files in each partition of a zone.")
    parser.add_argument("--zone", required=True, help="partitioned zone; nothing else may write to it meanwhile")
    parser.add_argument("--key", default="order_date", help="its partition column, read as text")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlake-merge").getOrCreate()
    report = merge_small_files(spark, args.zone, args.key)
    before, after = report.agg(F.sum("files_before"), F.sum("files_after")).first()
    logging.getLogger(__name__).warning("%s: %s files before, %s after", args.zone, before, after)
    return 0


if __name__ == "__main__":
    sys.exit(main())
