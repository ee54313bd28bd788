"""Merging small files changes no row, and survives being stopped at any point."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.schemas import RAW_TYPED_SCHEMA
from orderlake.session import new_run_root
from orderlake.sources import compaction
from orderlake.sources.compaction import merge_small_files
from orderlake.sources.tables import read_table
from orderlake.sources.zones import read_zone


def rows_of(spark, zone):
    return Counter(map(str, read_zone(spark, zone, RAW_TYPED_SCHEMA).collect()))


def files_of(spark, zone):
    files = spark.read.schema(RAW_TYPED_SCHEMA).parquet(zone).select("order_date", F.col("_metadata.file_path")).distinct().collect()
    return {(r[0], r[1]) for r in files}


@pytest.fixture
def zone(spark, sf001):
    """Three loads of raw orders, some of whose dates only one load has."""
    path = f"{new_run_root(spark, 'test-merge')}/raw"
    raw = read_table(spark, sf001, "raw_orders").where("order_date is null or order_date < '2024-02-10'")
    for load in range(3):
        part = raw.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == load).where(f"order_date is null or order_date > '2024-01-0{load * 3}'")
        part.repartition(2).write.mode("append").partitionBy("order_date").parquet(path)
    return path


def test_every_partition_becomes_one_file(spark, zone):
    rows, files = rows_of(spark, zone), files_of(spark, zone)
    report = {r.order_date: tuple(r)[1:] for r in merge_small_files(spark, zone).collect()}
    before, dates = Counter(date for date, _ in files), Counter(date for date, _ in files)
    counts = {r[0]: r[1] for r in read_zone(spark, zone, RAW_TYPED_SCHEMA).groupBy("order_date").count().collect()}
    assert report == {date: (counts[date], before[date], 1) for date in dates}
    assert rows_of(spark, zone) == rows
    merged = files_of(spark, zone)
    assert {f for f in files if before[f[0]] == 1} == {f for f in merged if before[f[0]] == 1}
    assert {r.files_before for r in merge_small_files(spark, zone).collect()} == {1}
    assert files_of(spark, zone) == merged


def test_large_partitions_keep_several_files(spark, zone, monkeypatch):
    monkeypatch.setattr(compaction, "ONE_FILE_BYTES", 3_000)
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 8_000_000)
    monkeypatch.setattr(compaction, "MERGED_FILE_BYTES", 6_000)
    rows = rows_of(spark, zone)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so little data would all go to one task
    try:
        report = merge_small_files(spark, zone).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r.files_after for r in report) > 1 and all(r.files_after <= r.files_before for r in report)
    assert rows_of(spark, zone) == rows


def test_stopped_before_the_copy_is_complete(spark, zone, monkeypatch):
    rows, files = rows_of(spark, zone), files_of(spark, zone)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "_replace_partitions", stop)
        merge_small_files(spark, zone)
    assert rows_of(spark, zone) == rows and files_of(spark, zone) == files
    merge_small_files(spark, zone)
    assert rows_of(spark, zone) == rows and len(files_of(spark, zone)) < len(files)


def test_stopped_while_partitions_are_replaced(spark, zone, monkeypatch):
    """Some partitions are replaced and others already emptied when the run stops."""
    rows, replace = rows_of(spark, zone), compaction._replace_partitions

    def stop_halfway(copy, path, key):
        dates = sorted(r[0] for r in copy.select(key).where(f"{key} is not null").distinct().collect())
        replace(copy.where(F.col(key).isin(dates[: len(dates) // 2])), path, key)
        for date in dates[len(dates) // 2 :]:
            compaction.remove_own_folder(spark, f"{path}/{key}={date}")
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "_replace_partitions", stop_halfway)
        merge_small_files(spark, zone)
    assert rows_of(spark, zone) != rows
    merge_small_files(spark, zone)
    assert rows_of(spark, zone) == rows
    assert {r.files_after for r in merge_small_files(spark, zone).collect()} == {1}
