"""Monthly summaries kept current as landing files arrive.

Each micro-batch of new landing rows is cleaned and enriched, then reduced to
partial aggregates at (group, month, order_id) grain and written to
``partials/order_month=<m>/batch_id=<n>`` with dynamic partition overwrite.
Replaying a batch after a failure rewrites the same folders, so nothing is
counted twice.  Rows are shuffled once for both, by month and order.  The batch's
folders name the months it touched; their summary rows are then
recomputed from all partials of those months and replace only those months
of the published summary.  Distinct order counts stay exact across batches
because partials keep the order id; no row is ever dropped for being late.

State lives in files, not in executor memory, so a hot customer or month is
spread over the tasks of ordinary grouped aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.transforms import clean_orders, enrich_orders
from orderlake.streaming.ingest import landing_stream


# Tasks that share the orders of one month in a micro-batch, each writing one file.
WRITERS_PER_MONTH = 8


@dataclass(frozen=True)
class SummarySpec:
    """What a streaming summary groups by and how it totals.

    ``partial`` aggregates rows of one batch per (group, month, order_id);
    ``final`` combines partials per (group, month).
    """

    name: str
    group: str
    partial: tuple[Column, ...]
    final: tuple[Column, ...]
    columns: tuple[str, ...]


def customer_spec() -> SummarySpec:
    """Per customer and month: revenue, distinct orders, units."""
    return SummarySpec(
        name="customer_summary",
        group="customer_id",
        partial=(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("quantity")),
        final=(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").cast("long").alias("total_quantity"),
        ),
        columns=("customer_id", "order_month", "total_revenue", "order_count", "total_quantity"),
    )


def category_spec() -> SummarySpec:
    """Per category and month: revenue, distinct orders, mean unit price."""
    return SummarySpec(
        name="category_summary",
        group="category",
        partial=(
            F.sum("revenue").alias("revenue"),
            F.sum("unit_price").alias("price_sum"),
            F.count(F.lit(1)).alias("rows"),
        ),
        final=(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            (F.sum("price_sum") / F.sum("rows")).alias("avg_unit_price"),
        ),
        columns=("category", "order_month", "total_revenue", "order_count", "avg_unit_price"),
    )


def _month_filter(months: list) -> Column:
    known = [m for m in months if m is not None]
    cond = F.col("order_month").isin(*known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("order_month").isNull()
    return cond


def apply_batch(spec: SummarySpec, batch: DataFrame, batch_id: int, partials_path: str, summary_path: str) -> None:
    """Fold one micro-batch of landing rows into the partials and republish
    the touched months of the summary.  Safe to repeat for the same batch."""
    spark = batch.sparkSession
    writer = F.pmod(F.xxhash64("order_id"), F.lit(WRITERS_PER_MONTH))
    orders = enrich_orders(clean_orders(batch)).withColumn("writer", writer).repartition("order_month", "writer")
    partial = (
        orders.groupBy(spec.group, "order_month", "order_id", "writer")
        .agg(*spec.partial)
        .drop("writer")
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    (
        partial.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month", "batch_id")
        .parquet(partials_path)
    )
    partials = spark.read.schema(partial.schema).parquet(partials_path)
    months = [r["order_month"] for r in partials.where(F.col("batch_id") == batch_id).select("order_month").distinct().collect()]
    if not months:
        return
    summary = partials.where(_month_filter(months)).groupBy(spec.group, "order_month").agg(*spec.final)
    (
        summary.hint("rebalance", "order_month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(summary_path)
    )


def start_summary(
    spark: SparkSession,
    spec: SummarySpec,
    landing_path: str,
    state_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping ``spec``'s summary current under ``state_path``.

    ``state_path`` holds the stream checkpoint, the partials and the
    published summary (``summary/``).  Quoted empty fields stay empty text,
    so the summary equals the batch summary of the same rows.
    """
    partials_path = f"{state_path}/partials"
    summary_path = f"{state_path}/summary"
    rows = landing_stream(spark, landing_path, max_files_per_trigger, keep_empty=True)
    writer = (
        rows.writeStream.option("checkpointLocation", f"{state_path}/checkpoint")
        .foreachBatch(lambda df, bid: apply_batch(spec, df, bid, partials_path, summary_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summary(spark: SparkSession, spec: SummarySpec, state_path: str) -> DataFrame:
    """The published summary, columns in summary order."""
    return spark.read.parquet(f"{state_path}/summary").select(*spec.columns)
