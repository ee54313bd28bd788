"""Splitting a corpus into shards of equal size by sampled range boundaries.

Records are laid out along a key. A bounded sample, drawn in proportion to
record sizes, gives the boundaries that cut the key into ranges of about equal
bytes. Exact sums per range then place every record at its byte offset in the
corpus, and the offset decides the shard. A range that turns out overfull, as
one holding thousands of copies of a text, is subdivided, so no task ever
sorts more than a bounded number of records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import stored
from orderlake.llm.text import count_bytes
from orderlake.sources.tables import read_table

RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 64
MAX_ROWS_PER_PART = 500_000


def _range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of ``bounds`` (ascending) at or below the key, by bisection."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key < bounds[mid], _range_of(key, bounds[:mid], first)).otherwise(
        _range_of(key, bounds[mid + 1 :], first + mid + 1)
    )


def splitters(records: DataFrame, key: str, tie: str, size: str, ranges: int, total: int) -> list[int]:
    """Boundaries of ``ranges`` key ranges of about equal size.

    Each record enters the sample with a chance in proportion to its size.
    The draw is a hash of the record, so reruns agree. About ``ranges *
    SAMPLES_PER_RANGE`` keys reach the driver at any corpus size."""
    draw = F.shiftrightunsigned(F.xxhash64(tie, key, F.lit("draw")), 11) / F.lit(float(2**53))
    chance = F.col(size) * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    sample = sorted(r[0] for r in records.where(draw < chance).select(key).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def shard_by_size(records: DataFrame, key: str, tie: str, size: str, shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to shards - 1) and ``slot`` (its place in
    the shard, from 0 without gaps).

    Records follow ``key`` (a long), then ``tie``; ``size`` is a positive
    long. Shards hold equal sums of sizes up to one record at each boundary.
    Equal keys stay together unless a boundary or a subdivided range parts
    them. Null keys come first, and fully equal records are
    interchangeable. An empty table gives no rows. Columns named ``shard`` or
    ``slot`` are replaced; ``records`` is read several times, so pass a stored
    table."""
    records = records.drop("shard", "slot")
    total, count = records.agg(F.sum(size), F.count("*")).first()
    total = total or 0
    ranges = shards * RANGES_PER_SHARD
    bounds = splitters(records, key, tie, size, ranges, total)
    ranged = records.withColumn("__range", _range_of(F.coalesce(F.col(key), F.lit(-(2**63))), bounds))

    per_range = {r[0]: (r[1], r[2]) for r in ranged.groupBy("__range").agg(F.count("*"), F.sum(size)).collect()}
    most = max(1, min(MAX_ROWS_PER_PART, 2 * count // ranges))
    parts, row_starts, size_starts, rows_so_far, size_so_far = [], [], [], 0, 0
    for r in range(len(bounds) + 1):
        rows, held = per_range.get(r, (0, 0))
        parts.append(max(1, math.ceil(rows / most)))
        row_starts.append(rows_so_far)
        size_starts.append(size_so_far)
        rows_so_far, size_so_far = rows_so_far + rows, size_so_far + held

    def at_range(values: list[int]) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), F.col("__range") + 1)

    placed = ranged.withColumn("__part", F.pmod(F.xxhash64(tie, F.lit("part")), at_range(parts)))
    before = Window.partitionBy("__range").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = (
        placed.groupBy("__range", "__part")
        .agg(F.count("*").alias("__rows"), F.sum(size).alias("__held"))
        .select(
            "__range",
            "__part",
            (at_range(row_starts) + F.coalesce(F.sum("__rows").over(before), F.lit(0))).alias("__row_start"),
            (at_range(size_starts) + F.coalesce(F.sum("__held").over(before), F.lit(0))).alias("__size_start"),
        )
    )
    along = Window.partitionBy("__range", "__part").orderBy(key, tie)
    offset = F.col("__size_start") + F.sum(size).over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) / 2
    sharded = stored(
        placed.join(part_starts, ["__range", "__part"])
        .withColumn("__row", F.col("__row_start") + F.row_number().over(along) - 1)
        .withColumn("shard", F.least(F.floor(offset * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .drop("__range", "__part", "__row_start", "__size_start"),
        "shards",
    )
    firsts = {r[0]: r[1] for r in sharded.groupBy("shard").agg(F.min("__row")).collect()}
    first = F.element_at(F.array(*(F.lit(firsts.get(s, 0)).cast("long") for s in range(shards))), F.col("shard") + 1)
    return sharded.withColumn("slot", F.col("__row") - first).drop("__row")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size (UTF-8 bytes and one for the separator), text_crc32,
    law, shard, slot and grown_shard of every document, in shards of equal
    bytes; copies of a text are neighbours.

    A null text has no bytes. ``grown_shard`` is null: under a law of equal
    bytes, boundaries move with the corpus."""
    measured = stored(
        documents.select(
            "doc_id",
            (count_bytes(F.col("text")) + 1).alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("text_key"),
        ),
        "sizes",
    )
    return shard_by_size(measured, "text_key", "doc_id", "size", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
