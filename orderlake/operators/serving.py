"""Serving queries over the published tables.

The top-k query keeps ``limit`` directly after ``orderBy`` so Spark plans it
as ``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge.  The ranked lists are global sorts (range
partitioned) and are meant for serving, not for further processing.  Spark
orders NaN above every number, so NaN totals come first in descending order.
Remaining output columns break ties so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def preview_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """Some n rows of the orders table, in no set order."""
    return orders.limit(n)


def top_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue order rows with customer and category."""
    return (
        orders.select("order_id", "customer_id", "category", "revenue")
        .orderBy(F.desc("revenue"), "order_id", "customer_id", "category")
        .limit(k)
    )


def ranked_customers(customer_summary: DataFrame) -> DataFrame:
    """Customer-month revenue rows, largest first; months are not combined."""
    return customer_summary.select("customer_id", "order_month", "total_revenue").orderBy(
        F.desc("total_revenue"), "customer_id", "order_month"
    )


def ranked_categories(category_summary: DataFrame) -> DataFrame:
    """Category-month revenue rows with order counts, largest first."""
    return category_summary.select("category", "order_month", "total_revenue", "order_count").orderBy(
        F.desc("total_revenue"), "category", "order_month"
    )


def ask(spark: SparkSession, question: str, database: str) -> DataFrame:
    """Answer SQL text that calls the published tables of ``database`` by their plain names."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(question)
    finally:
        spark.catalog.setCurrentDatabase(before)


def serve_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames passed by name, with no session view names."""
    return spark.sql(query, **tables)
