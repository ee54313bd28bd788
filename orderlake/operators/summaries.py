"""Monthly revenue summaries of enriched orders.

Both summaries are one ``groupBy`` each.  Spark plans the exact distinct order
count as a two-phase aggregate whose first shuffle is keyed by
(group, order_id), so a customer or category holding a third of all rows is
still spread over many tasks, and the sums are combined map-side before any
shuffle.  The approximate variant replaces the distinct count with a
HyperLogLog++ sketch, which needs a single shuffle of partial sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.transforms import ENRICH_ORDERS_SQL, clean_orders, conform_columns, enrich_orders
from orderlake.schemas import KEY_COLUMNS
from orderlake.sources.tables import read_table

# Relative standard deviation asked of the per-group HyperLogLog++ sketches:
# 16,384 registers (about 12 KB per group) and a standard error near 0.8%, so
# the 5% error bound is about six standard errors.
APPROX_RSD = 0.01


def customer_month_summary(orders: DataFrame) -> DataFrame:
    """Per customer and month: total revenue, distinct orders and total units.

    Repeated rows add to both sums each time but count once in order_count;
    a NULL month is a group of its own.
    """
    return orders.groupBy("customer_id", "order_month").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def category_month_summary(orders: DataFrame) -> DataFrame:
    """Per category and month: total revenue, distinct orders and the plain
    per-row mean unit price (not weighted by quantity)."""
    return orders.groupBy("category", "order_month").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def category_summary_approx_orders(orders: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """The category-month summary with a sketched distinct order count."""
    return orders.groupBy("category", "order_month").agg(
        F.sum("revenue").alias("total_revenue"),
        F.approx_count_distinct("order_id", rsd).alias("order_count_estimate"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def _balanced(o, cu, ca, tolerance: float):
    def close(a, b):
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
        return (a == b) | (F.abs(a - b) <= F.lit(tolerance) * scale)

    all_nan = F.isnan(o) & F.isnan(cu) & F.isnan(ca)
    finite = ~(F.isnan(o) | F.isnan(cu) | F.isnan(ca))
    return F.coalesce(all_nan | (finite & close(o, cu) & close(o, ca)), F.lit(False))


def summary_reconciliation(
    orders: DataFrame,
    customer_summary: DataFrame,
    category_summary: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Per month, compare total revenue of orders and of two stored summaries.

    Each side is reduced to one row per month before the joins, so the joins
    are between month-sized tables.  A NULL month matches itself.  balanced
    holds when the three totals agree within the relative tolerance or are
    all NaN.
    """
    by_month = orders.groupBy("order_month").agg(F.sum("revenue").alias("orders_revenue"))
    cust = customer_summary.groupBy(F.col("order_month").alias("_cust_month")).agg(
        F.sum("total_revenue").alias("customer_revenue")
    )
    cat = category_summary.groupBy(F.col("order_month").alias("_cat_month")).agg(
        F.sum("total_revenue").alias("category_revenue")
    )
    joined = by_month.join(cust, F.col("order_month").eqNullSafe(F.col("_cust_month")), "left").join(
        cat, F.col("order_month").eqNullSafe(F.col("_cat_month")), "left"
    )
    o, cu, ca = F.col("orders_revenue"), F.col("customer_revenue"), F.col("category_revenue")
    return joined.select("order_month", o, cu, ca, _balanced(o, cu, ca, tolerance).alias("balanced"))


def reconcile_orders(orders: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Monthly reconciliation of orders against the two summaries derived
    from them, in one pass.

    One ``GROUPING SETS`` aggregate totals revenue per month, per (customer,
    month) and per (category, month) from a single scan; a second aggregate
    folds each level into one total per month.  The customer and category
    totals are therefore sums of summary rows, as they would be when read
    from the published summaries.
    """
    levels = orders.groupingSets(
        [["order_month"], ["customer_id", "order_month"], ["category", "order_month"]],
        "order_month",
        "customer_id",
        "category",
    ).agg(F.sum("revenue").alias("revenue"), F.grouping_id().alias("level"))
    month_only = 0b011
    with_customer = 0b001
    with_category = 0b010
    per_month = levels.groupBy("order_month").agg(
        F.sum(F.when(F.col("level") == month_only, F.col("revenue"))).alias("orders_revenue"),
        F.sum(F.when(F.col("level") == with_customer, F.col("revenue"))).alias("customer_revenue"),
        F.sum(F.when(F.col("level") == with_category, F.col("revenue"))).alias("category_revenue"),
    )
    o, cu, ca = F.col("orders_revenue"), F.col("customer_revenue"), F.col("category_revenue")
    return per_month.select("order_month", o, cu, ca, _balanced(o, cu, ca, tolerance).alias("balanced"))


def stage_counts(landing: DataFrame) -> DataFrame:
    """Row counts at each stage of clean, enrich and both summaries.

    Nothing is written and the landing rows are scanned once: every row is
    conformed and flagged with whether cleaning keeps it, then grouped by
    (flag, customer, category, month), a table far smaller than the input.
    The input and cleaned counts are sums over it, and each summary's row
    count is the number of its distinct keys among the kept groups.
    """
    conformed = enrich_orders(conform_columns(landing))
    kept = F.lit(True)
    for key in KEY_COLUMNS:
        kept = kept & F.col(key).isNotNull()
    kept = kept & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    groups = (
        conformed.withColumn("_kept", F.coalesce(kept, F.lit(False)))
        .groupBy("_kept", "customer_id", "category", "order_month")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_rows"))), F.lit(0)).cast("long").alias("rows_clean"),
        F.count_distinct(F.when(F.col("_kept"), F.struct("customer_id", "order_month"))).alias("customer_rows"),
        F.count_distinct(F.when(F.col("_kept"), F.struct("category", "order_month"))).alias("category_rows"),
    )


def _enriched_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_orders(clean_orders(read_table(spark, tables_dir, "landing_orders")))


def customer_month_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-month summary of the landing orders."""
    return customer_month_summary(_enriched_landing(spark, tables_dir))


def category_month_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-month summary of the landing orders."""
    return category_month_summary(_enriched_landing(spark, tables_dir))


def category_summary_approx_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-month summary of the landing orders with sketched order counts."""
    return category_summary_approx_orders(_enriched_landing(spark, tables_dir))


def summary_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue reconciliation of orders against both summaries."""
    return reconcile_orders(_enriched_landing(spark, tables_dir))


def elt_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage row counts of an in-memory ELT run over the landing orders."""
    return stage_counts(read_table(spark, tables_dir, "landing_orders"))


# DuckDB SQL stating the summaries over the enriched landing rows.
def customer_month_summary_sql(orders_sql: str) -> str:
    return (
        "SELECT customer_id, order_month, sum(revenue) AS total_revenue, "
        "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity "
        f"FROM ({orders_sql}) AS o GROUP BY customer_id, order_month"
    )


def category_month_summary_sql(orders_sql: str) -> str:
    return (
        "SELECT category, order_month, sum(revenue) AS total_revenue, "
        "CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, avg(unit_price) AS avg_unit_price "
        f"FROM ({orders_sql}) AS o GROUP BY category, order_month"
    )


CUSTOMER_MONTH_SUMMARY_SQL = customer_month_summary_sql(ENRICH_ORDERS_SQL)
CATEGORY_MONTH_SUMMARY_SQL = category_month_summary_sql(ENRICH_ORDERS_SQL)

ELT_STAGE_COUNTS_SQL = (
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM landing_orders) AS rows_in, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({ENRICH_ORDERS_SQL}) AS e) AS rows_clean, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({CUSTOMER_MONTH_SUMMARY_SQL}) AS c) AS customer_rows, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({CATEGORY_MONTH_SUMMARY_SQL}) AS g) AS category_rows"
)

SUMMARY_RECONCILIATION_SQL = (
    "WITH o AS (SELECT order_month, sum(revenue) AS orders_revenue FROM "
    f"({ENRICH_ORDERS_SQL}) AS e GROUP BY order_month), "
    "c AS (SELECT order_month, sum(total_revenue) AS customer_revenue FROM "
    f"({CUSTOMER_MONTH_SUMMARY_SQL}) AS s GROUP BY order_month), "
    "g AS (SELECT order_month, sum(total_revenue) AS category_revenue FROM "
    f"({CATEGORY_MONTH_SUMMARY_SQL}) AS s GROUP BY order_month) "
    "SELECT o.order_month, orders_revenue, customer_revenue, category_revenue, "
    "COALESCE((isnan(orders_revenue) AND isnan(customer_revenue) AND isnan(category_revenue)) OR "
    "(NOT isnan(orders_revenue) AND NOT isnan(customer_revenue) AND NOT isnan(category_revenue) AND "
    "abs(orders_revenue - customer_revenue) <= 1e-9 * greatest(abs(orders_revenue), abs(customer_revenue), 1e-300) AND "
    "abs(orders_revenue - category_revenue) <= 1e-9 * greatest(abs(orders_revenue), abs(category_revenue), 1e-300)), false) AS balanced "
    "FROM o LEFT JOIN c ON o.order_month IS NOT DISTINCT FROM c.order_month "
    "LEFT JOIN g ON o.order_month IS NOT DISTINCT FROM g.order_month"
)
