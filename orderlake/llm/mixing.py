"""Mixing sources to target weights by weighted fair queueing.

Every document of a source's shuffled order gets a virtual finish time: the
source's words up to and including it, divided by the source's target. Reading
all sources in order of finish time serves each in proportion to its target,
and the mix ends when its word budget is spent. A source whose target exceeds
its size goes round a second time.

Within a source, finish times follow the shuffled order. The end of the mix is
therefore one position per source and round, and whether a document is taken
is a comparison with it: texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import stored
from orderlake.llm.text import count_words
from orderlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
ROUNDS = 2
ROWS_PER_BUCKET = 50_000


def _source_key(source: Column) -> Column:
    """A text that is never null and unique to each source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float) -> DataFrame:
    """source_key, source_size and target of every source.

    Sources in code point order, null last, take ``weights`` in turn. They share
    ``budget`` times all words by weight, but none gets more than ROUNDS times its
    size: what is left over goes to the others by weight. The shares then are
    the weight times one common level, or the limit where that is less; sorted by
    limit per weight, the level follows from running sums. This works on one row
    per source."""
    per_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source_key") == "", "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    shares = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * ROUNDS)
    shares = shares.withColumn("fill", F.col("limit") / F.col("weight"))
    by_fill = everything.orderBy("fill", "source_key")
    upto = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum("limit").over(upto), F.lit(0))
    level = left / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    # The first source in this order that doesn't reach its limit sets the level.
    shares = shares.withColumn("level", level)
    first = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "source_key", "level"))).over(everything)
    common = F.coalesce(first["level"], F.lit(float("inf")))
    return shares.select(
        "source_key",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * common).alias("target"),
    )


def _finish_times(sizes: DataFrame, targets: DataFrame, bits: int) -> DataFrame:
    """source_key, place, round, size and finish of each document and round.

    The running sum within a source is taken in two steps, over buckets of
    the shuffled order and inside each bucket, so that a source with most of the
    corpus is spread over many tasks."""
    rows = sizes.where("size > 0").withColumn("bucket", F.shiftright("place", 63 - bits))
    sums = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_key", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_key", "bucket").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    served = F.col("start") + F.sum("size").over(inside)
    return (
        rows.join(starts, ["source_key", "bucket"])
        .withColumn("served", served)
        .join(targets, "source_key")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(ROUNDS - 1))))
        .select(
            "source_key",
            "place",
            "round",
            "size",
            ((F.col("served") + F.col("round") * F.col("source_size")) / F.col("target")).alias("finish"),
        )
    )


def last_places(sizes: DataFrame, targets: DataFrame, budget_words: float, rows: int) -> DataFrame:
    """source_key, source_size, target and ``last``: for each round, the last
    place in the source's shuffled order that the mix takes (null: none).

    The global order of finish times is cut where its running sum of words
    reaches the budget: first to a narrow interval of finish times, by sums per
    interval, then inside it."""
    steps = max(64, rows // ROWS_PER_BUCKET)
    timed = _finish_times(sizes, targets, max(6, (steps - 1).bit_length()))
    timed = stored(timed.withColumn("interval", F.floor(F.col("finish") * steps)), "finish-times")
    upto = Window.partitionBy(F.lit(0)).orderBy("interval")
    sums = timed.groupBy("interval").agg(F.sum("size").alias("held")).withColumn("served", F.sum("held").over(upto))
    cut = sums.where(F.col("served") > budget_words).orderBy("interval").first()
    taken = timed
    if cut is not None:
        order = Window.partitionBy("interval").orderBy("finish", "source_key", "place")
        edge = timed.where(F.col("interval") == cut["interval"]).withColumn("served", F.sum("size").over(order))
        edge = edge.where(F.col("served") <= budget_words - (cut["served"] - cut["held"])).drop("served")
        taken = timed.where(F.col("interval") < cut["interval"]).unionByName(edge)
    lasts = [F.max(F.when(F.col("round") == r, F.col("place"))) for r in range(ROUNDS)]
    return targets.join(taken.groupBy("source_key").agg(F.array(*lasts).alias("last")), "source_key", "left")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size`` and ``target`` of
    their source, and ``copies``: how often the mix takes the document.

    The mix has ``budget`` times the corpus' words. A null source is a source of its
    own. Documents without words, null texts included, are taken 0 times.
    Repeated rows are shuffled as one and taken alike. Existing columns of these names are
    replaced. An empty table gives no rows."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("place")), 1)
    measured = documents.withColumn("size", count_words(F.col("text")))
    sizes = stored(measured.select(_source_key(F.col("source")).alias("source_key"), place.alias("place"), "size"), "sizes")
    rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = stored(source_targets(sizes, weights, budget), "targets")
    lasts = stored(last_places(sizes, targets, budget * words, rows), "last-places").select(
        F.col("source_key").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"), F.col("last").alias("__last")
    )
    taken = F.aggregate("__last", F.lit(0), lambda n, last: n + F.when(place <= last, 1).otherwise(0))
    joined = measured.drop("source_size", "target", "copies").withColumn("__source", _source_key(F.col("source")))
    return (
        joined.join(lasts, "__source")
        .withColumn("copies", F.when(F.col("size") > 0, F.coalesce(taken, F.lit(0))).otherwise(0))
        .withColumnsRenamed({"__source_size": "source_size", "__target": "target"})
        .drop("__source", "__last")
    )


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    mixed = mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
