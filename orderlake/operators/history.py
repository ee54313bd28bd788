"""Every version an order has had, and revenue with each order counted once.

Senders repeat rows, send files again and correct orders in later files. The history
first reduces each file to one state per order, so an order has at most as many
states as there are files, however often its rows are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.transforms import clean_orders, cleaned_orders_sql, enrich_orders, enriched_orders_sql
from orderlake.schemas import BUSINESS_COLUMNS
from orderlake.sources.tables import read_table

_STATE_COLUMNS = tuple(c for c in BUSINESS_COLUMNS if c != "order_id")


def order_history(landing: DataFrame, files: DataFrame) -> DataFrame:
    """One row per order and version, with the time span in which it held.

    If a file has different rows for an order, the greatest counts (NULL lowest).
    A file that repeats the state before it starts no version; a state that
    comes back after another does. Rows of files without an arrival time are left out.
    """
    state = F.struct(*_STATE_COLUMNS)
    # Dealt out before they are grouped, so that no task sorts a whole input split.
    dealt = landing.where(F.col("order_id").isNotNull()).repartition("order_id", "landing_file")
    states = dealt.groupBy("order_id", "landing_file").agg(F.max(state).alias("state"))
    timed = states.join(files.select("landing_file", "landed_at"), "landing_file")
    arrival = Window.partitionBy("order_id").orderBy("landed_at", "landing_file")
    changed = timed.withColumn("before", F.lag("state").over(arrival)).where(~F.col("state").eqNullSafe(F.col("before")))
    valid_to = F.lead("landed_at").over(arrival)
    return changed.select(
        "order_id",
        F.row_number().over(arrival).alias("version_no"),
        *[F.col(f"state.{c}").alias(c) for c in _STATE_COLUMNS],
        "landing_file",
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.lead(F.lit(True), 1, False).over(arrival).alias("followed"),
    ).withColumn("is_current", ~F.col("followed")).drop("followed")


def revenue_counted_once(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Revenue of all published rows beside that of each order's current version,
    per category and month. NaN revenue counts on neither side; a side without rows is 0."""
    published = enrich_orders(clean_orders(landing)).withColumn("actual", F.lit(False))
    current = order_history(landing, files).where("is_current")
    actual = enrich_orders(clean_orders(current)).withColumn("actual", F.lit(True))
    rows = published.unionByName(actual).where(~F.isnan("revenue"))

    def side(is_actual: bool, value):
        return F.when(F.col("actual") == F.lit(is_actual), value)

    return rows.groupBy("category", "order_month").agg(
        F.count(side(False, F.lit(1))).alias("published_rows"),
        F.coalesce(F.sum(side(False, F.col("revenue"))), F.lit(0.0)).alias("published_revenue"),
        F.count(side(True, F.lit(1))).alias("order_count"),
        F.coalesce(F.sum(side(True, F.col("revenue"))), F.lit(0.0)).alias("actual_revenue"),
    )


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the landing orders."""
    return order_history(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))


def revenue_counted_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far repeated and corrected landing rows inflate revenue."""
    return revenue_counted_once(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))


# DuckDB SQL stating both reports; a file's greatest state is its last in column order.
_ORDERED = ", ".join(f"{c} DESC NULLS LAST" for c in _STATE_COLUMNS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER arrival" for c in _STATE_COLUMNS)

ORDER_HISTORY_SQL = (
    f"SELECT order_id, CAST(row_number() OVER arrival AS INTEGER) AS version_no, {', '.join(_STATE_COLUMNS)}, landing_file, "
    "landed_at AS valid_from, lead(landed_at) OVER arrival AS valid_to, "
    "row_number() OVER arrival = count(*) OVER (PARTITION BY order_id) AS is_current FROM ("
    f"SELECT *, row_number() OVER arrival = 1 OR {_CHANGED} AS changed FROM ("
    f"SELECT o.*, f.landed_at, row_number() OVER (PARTITION BY order_id, o.landing_file ORDER BY {_ORDERED}) AS place "
    "FROM landing_orders o JOIN landing_files f ON o.landing_file = f.landing_file WHERE order_id IS NOT NULL) AS ranked "
    "WHERE place = 1 WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at, landing_file)) AS states "
    "WHERE changed WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at, landing_file)"
)

_CURRENT_SQL = f"(SELECT * FROM ({ORDER_HISTORY_SQL}) AS versions WHERE is_current)"

REVENUE_COUNTED_ONCE_SQL = (
    "SELECT category, order_month, CAST(count(*) FILTER (NOT actual) AS BIGINT) AS published_rows, "
    "coalesce(sum(revenue) FILTER (NOT actual), 0) AS published_revenue, "
    "CAST(count(*) FILTER (actual) AS BIGINT) AS order_count, coalesce(sum(revenue) FILTER (actual), 0) AS actual_revenue FROM ("
    f"SELECT *, false AS actual FROM ({enriched_orders_sql('landing_orders', typed=False)}) AS p UNION ALL "
    f"SELECT *, true FROM ({enriched_orders_sql(_CURRENT_SQL + ' AS current_orders', typed=False)}) AS a"
    ") AS sides WHERE NOT isnan(revenue) GROUP BY category, order_month"
)
