"""Customers followed by the month of their first order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.transforms import ENRICH_ORDERS_SQL, enrich_orders_job


def _month_number(month: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each cohort order again, and what they spend, per
    number of months after their first.

    ``orders`` are enriched order rows; those without a month are left out. They are reduced to
    one row per customer and month first, so a customer with very many orders
    weighs no more than their months. NaN revenue is left out of the sums.
    """
    revenue = F.sum(F.when(~F.isnan("revenue"), F.col("revenue"))).alias("revenue")
    months = orders.where(F.col("order_month").isNotNull()).groupBy("customer_id", "order_month").agg(revenue)
    first = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    later = _month_number(F.col("order_month")) - _month_number(F.col("cohort_month"))
    active = first.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_later",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of the landing orders' customers."""
    return customer_cohort_retention(enrich_orders_job(spark, tables_dir))


# DuckDB SQL stating the report.
CUSTOMER_COHORT_RETENTION_SQL = (
    f"WITH o AS (SELECT * FROM ({ENRICH_ORDERS_SQL}) AS e WHERE order_month IS NOT NULL), "
    "c AS (SELECT customer_id, min(order_month) AS cohort_month FROM o GROUP BY customer_id), "
    "s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month) "
    "SELECT cohort_month, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_month || '-01' AS DATE)) AS INTEGER) "
    "AS months_later, CAST(any_value(cohort_size) AS BIGINT) AS cohort_size, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers, "
    "count(DISTINCT customer_id) / any_value(cohort_size) AS retention, "
    "coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS revenue "
    "FROM o JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, order_month"
)
