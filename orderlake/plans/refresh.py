"""Adding new landing files to the validated orders by renewing only the months they touch.

Every refresh writes the renewed months of all three datasets to folders of its own and then
commits: one small file says in which refresh each month's current files were written. Until
that file is there, readers see the state before, so an interrupted refresh changes nothing
and is simply run again. Months without new rows keep their files. Superseded files stay where
they are for the caller's retention policy. One refresh runs at a time.

Run as a module to add a folder of landing files::

    python -m orderlake.plans.refresh --landing s3a://bucket/retail/landing --validated s3a://bucket/retail/monthly
"""

from __future__ import annotations

import argparse
import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.audit import source_file
from orderlake.operators.summaries import category_month_summary, customer_month_summary
from orderlake.operators.transforms import clean_orders, enrich_orders, enriched_orders_sql
from orderlake.schemas import CURATED_SCHEMAS, LANDING_TEXT_SCHEMA
from orderlake.session import new_run_root
from orderlake.sources.landing import read_landing_text, readable_paths
from orderlake.sources.tables import read_table
from orderlake.sources.zones import path_exists, remove_own_folder, write_partitioned

COMMITS = "version long, refresh string, order_month string, written_by string, orders long, total_revenue double"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MonthlyOrders:
    """Validated orders and both summaries under one folder, each month replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _rows(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        found = path_exists(self.spark, path)
        return self.spark.read.schema(schema).parquet(path) if found else self.spark.createDataFrame([], schema)

    def months(self) -> DataFrame:
        """order_month, written_by, orders and total_revenue of each current month, by the latest commit."""
        commits = self._rows("commits", COMMITS)
        latest = commits.agg(F.max("version")).first()[0]
        return commits.where((F.col("version") == F.lit(latest)) & F.col("written_by").isNotNull()).drop("version", "refresh")

    def taken(self) -> DataFrame:
        """landing_file of every file that a committed refresh has taken."""
        committed = self._rows("commits", COMMITS).select("refresh").distinct()
        return self._rows("files", "landing_file string, refresh string").join(committed, "refresh", "left_semi").select("landing_file")

    def read(self, name: str, months: DataFrame | None = None) -> DataFrame:
        """The current rows of orders, customer_summary or category_summary, or those of some ``months``."""
        live = (self.months() if months is None else months).select("written_by", "order_month").collect()
        folder, schema = f"{self.root}/{name}", CURATED_SCHEMAS[name]
        if not live:
            return self.spark.createDataFrame([], schema)
        paths = [f"{folder}/refresh={by}/order_month={NULL_PARTITION if month is None else month}" for by, month in live]
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(schema.fieldNames())

    def refresh(self, landing: DataFrame) -> DataFrame:
        """Add the rows of files not taken before; return one row per month: its orders before
        and after, its revenue, and whether it was rewritten.

        ``landing`` holds order rows with their ``landing_file``. A file is taken whole or not at all: rows
        offered later under the same name are skipped. Files that bring no usable row are taken too."""
        before, refresh = self.months(), uuid.uuid4().hex
        new = landing.join(self.taken(), "landing_file", "left_anti")
        staged = f"{self.root}/staged/refresh={refresh}"
        write_partitioned(enrich_orders(clean_orders(new)), staged, ["order_month"])
        orders_schema = CURATED_SCHEMAS["orders"]
        added = self.spark.read.schema(orders_schema).parquet(staged).select(orders_schema.fieldNames())
        touched = added.select(F.col("order_month").alias("touched")).distinct()
        same_month = F.col("order_month").eqNullSafe(F.col("touched"))

        months = before
        if not touched.isEmpty():
            renewed = self.read("orders", before.join(touched, same_month, "left_semi")).union(added)
            write_partitioned(renewed, f"{self.root}/orders/refresh={refresh}", ["order_month"])
            written = self.spark.read.schema(orders_schema).parquet(f"{self.root}/orders/refresh={refresh}")
            write_partitioned(customer_month_summary(written), f"{self.root}/customer_summary/refresh={refresh}", ["order_month"])
            write_partitioned(category_month_summary(written), f"{self.root}/category_summary/refresh={refresh}", ["order_month"])
            totals = written.groupBy("order_month").agg(F.count("*").alias("orders"), F.sum("revenue").alias("total_revenue"))
            kept = before.join(touched, same_month, "left_anti")
            months = kept.unionByName(totals.withColumn("written_by", F.lit(refresh)))

        report = self._report(before, months, refresh)
        files = new.select("landing_file").distinct()
        if not files.isEmpty():
            files.write.parquet(f"{self.root}/files/refresh={refresh}")
            self._commit(months, refresh)
        remove_own_folder(self.spark, staged)
        return report

    def _report(self, before: DataFrame, months: DataFrame, refresh: str) -> DataFrame:
        """The months of two commits side by side, as a local table: later refreshes don't change it."""
        old = before.select(F.col("order_month").alias("old_month"), F.col("orders").alias("orders_before"))
        both = months.join(old, F.col("order_month").eqNullSafe(F.col("old_month")), "left").select(
            "order_month",
            F.coalesce("orders_before", F.lit(0)).alias("orders_before"),
            F.col("orders").alias("orders_after"),
            "total_revenue",
            (F.col("written_by") == refresh).alias("rewritten"),
        )
        return self.spark.createDataFrame(both.collect(), both.schema)

    def _commit(self, months: DataFrame, refresh: str) -> None:
        """Write the next commit as one file, which appears whole or not at all. A commit
        without months is one row that names only its refresh."""
        version = (self._rows("commits", COMMITS).agg(F.max("version")).first()[0] or 0) + 1
        only_refresh = self.spark.range(1).select(F.lit(refresh).alias("refresh"))
        rows = only_refresh.unionByName(months.withColumn("refresh", F.lit(refresh)), allowMissingColumns=True)
        rows = rows.select(F.lit(version).cast("long").alias("version"), "refresh", "order_month", "written_by", "orders", "total_revenue")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def refresh_from_path(spark: SparkSession, landing_path: str, validated_root: str) -> DataFrame:
    """Add the files of a landing folder that were not taken before; only these are read."""
    zone = MonthlyOrders(spark, validated_root)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(landing_path)
    new = listed.select(source_file().alias("landing_file")).join(zone.taken(), "landing_file", "left_anti").collect()
    if not new:
        return zone.refresh(spark.createDataFrame([], LANDING_TEXT_SCHEMA).withColumn("landing_file", F.lit("")))
    return zone.refresh(read_landing_text(spark, readable_paths([row[0] for row in new])).withColumnRenamed("_source_file", "landing_file"))


def refresh_touched_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the landing files that arrived last change in the months published from all earlier ones."""
    rows = read_table(spark, tables_dir, "landing_orders")
    files = read_table(spark, tables_dir, "landing_files")
    last = files.agg(F.max("landed_at").alias("last"))
    newest = files.join(last, F.col("landed_at") == F.col("last"), "left_semi").select("landing_file")
    zone = MonthlyOrders(spark, new_run_root(spark, "monthly"))
    zone.refresh(rows.join(newest, "landing_file", "left_anti"))
    return zone.refresh(rows)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Add new landing files to the validated orders, month by month.")
    parser.add_argument("--landing", required=True, help="folder of landing CSV files; those taken before are skipped")
    parser.add_argument("--validated", required=True, help="folder of the monthly datasets")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlake-refresh").getOrCreate()
    months = refresh_from_path(spark, args.landing, args.validated)
    logging.getLogger(__name__).warning("renewed %d months", months.where("rewritten").count())
    return 0


_EARLIER = "(SELECT o.* FROM landing_orders o JOIN landing_files f USING (landing_file) WHERE landed_at < (SELECT max(landed_at) FROM landing_files)) AS e"
REFRESH_TOUCHED_MONTHS_SQL = (
    "SELECT a.order_month, coalesce(orders_before, 0) AS orders_before, orders_after, total_revenue, "
    "orders_after > coalesce(orders_before, 0) AS rewritten FROM "
    f"(SELECT order_month, count(*) AS orders_after, sum(revenue) AS total_revenue FROM ({enriched_orders_sql('landing_orders', typed=False)}) AS o GROUP BY order_month) AS a "
    f"LEFT JOIN (SELECT order_month, count(*) AS orders_before FROM ({enriched_orders_sql(_EARLIER, typed=False)}) AS o GROUP BY order_month) AS b "
    "ON a.order_month IS NOT DISTINCT FROM b.order_month"
)

if __name__ == "__main__":
    sys.exit(main())
