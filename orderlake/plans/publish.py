"""Building and serving the curated tables from raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.summaries import category_month_summary_sql, customer_month_summary_sql
from orderlake.operators.transforms import clean_orders, conform_columns, enrich_orders, enriched_orders_sql
from orderlake.operators.serving import ask, preview_orders, ranked_categories, ranked_customers, top_orders
from orderlake.plans.ingest import read_raw_partitions
from orderlake.plans.load import load_curated, load_report
from orderlake.plans.transform import ValidatedPaths, read_validated_orders, transform
from orderlake.schemas import AUDIT_SCHEMA, KEY_COLUMNS, ORDERS_PARTITIONS, RAW_TYPED_SCHEMA
from orderlake.session import new_run_root
from orderlake.sources.catalog import create_database, register_external_table
from orderlake.sources.tables import read_table
from orderlake.sources.zones import overlaps, write_partitioned

CURATED_DATABASE = "orderlake_curated"


def publish_raw(spark: SparkSession, raw: DataFrame, root: str, database: str = CURATED_DATABASE) -> dict[str, int]:
    """Transform raw rows into the validated zone under ``root`` and publish
    the curated tables; return the load's row counts."""
    transform(spark, raw, f"{root}/validated")
    return load_curated(spark, f"{root}/validated", f"{root}/curated", database, f"{root}/catalog")


def _curated(spark: SparkSession, tables_dir: str, label: str) -> str:
    root = new_run_root(spark, label)
    publish_raw(spark, read_table(spark, tables_dir, "raw_orders"), root)
    return CURATED_DATABASE


def transform_validated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated orders written from the raw orders, read back."""
    root = new_run_root(spark, "transform")
    transform(spark, read_table(spark, tables_dir, "raw_orders"), f"{root}/validated")
    return read_validated_orders(spark, ValidatedPaths(f"{root}/validated").orders)


def load_curated_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three curated tables published from the raw orders."""
    root = new_run_root(spark, "load")
    return load_report(spark, publish_raw(spark, read_table(spark, tables_dir, "raw_orders"), root))


def serve_preview_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the published orders table."""
    db = _curated(spark, tables_dir, "serve")
    return preview_orders(spark.table(f"{db}.orders"))


def serve_top_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue published orders."""
    db = _curated(spark, tables_dir, "serve")
    return top_orders(spark.table(f"{db}.orders"))


def serve_ranked_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published customer-month revenue, largest first."""
    db = _curated(spark, tables_dir, "serve")
    return ranked_customers(spark.table(f"{db}.customer_summary"))


def serve_ranked_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published category-month revenue, largest first."""
    db = _curated(spark, tables_dir, "serve")
    return ranked_categories(spark.table(f"{db}.category_summary"))


def sql_category_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly revenue, share and growth, asked as SQL over the published orders."""
    return ask(spark, CATEGORY_GROWTH_SQL, _curated(spark, tables_dir, "growth"))


def publish_traced_orders(spark: SparkSession, raw: DataFrame, path: str, database: str, database_location: str | None = None) -> DataFrame:
    """Publish the validated orders with each row's load time and source file as
    ``database.traced_orders``; return the table."""
    audit = AUDIT_SCHEMA.fieldNames()
    write_partitioned(enrich_orders(clean_orders(raw, audit)), path, list(ORDERS_PARTITIONS))
    create_database(spark, database, database_location)
    return spark.table(register_external_table(spark, database, "traced_orders", path, partitioned=True))


def account_per_file(raw: DataFrame, published: DataFrame) -> DataFrame:
    """What became of each source file's raw rows: published, or dropped for a
    missing key or for measures that are not positive."""
    rows = conform_columns(raw, ["_source_file"])
    missing = F.lit(False)
    for key in KEY_COLUMNS:
        missing = missing | F.col(key).isNull()
    positive = F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))
    dropped = rows.groupBy("_source_file").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(missing).alias("missing_key_rows"),
        F.count_if(~missing & ~positive).alias("rejected_measure_rows"),
    )
    kept = published.groupBy("_source_file").agg(F.count("*").alias("published_rows"), F.sum("revenue").alias("published_revenue"))
    return dropped.join(kept, "_source_file", "left").fillna(0, ["published_rows"]).withColumn(
        "published_revenue", F.coalesce("published_revenue", F.lit(0.0))
    )


def trace_published_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw orders published with their origin, accounted for per source file."""
    root = new_run_root(spark, "trace")
    raw = read_table(spark, tables_dir, "raw_orders")
    return account_per_file(raw, publish_traced_orders(spark, raw, f"{root}/orders", CURATED_DATABASE, f"{root}/catalog"))


def register_partitioned_table(spark: SparkSession, validated_orders_path: str, database: str, table: str = "orders_partitioned", database_location: str | None = None) -> DataFrame:
    """Register the partitioned validated orders directly as an external
    table, discovering its partitions, and read it by name.

    A database folder that overlaps the dataset is refused: managed files
    written there later would mix with, or replace, the dataset's own files.
    """
    if database_location is not None and overlaps(spark, database_location, validated_orders_path):
        raise ValueError(f"database location {database_location} overlaps dataset {validated_orders_path}")
    create_database(spark, database, database_location)
    name = register_external_table(spark, database, table, validated_orders_path, partitioned=True)
    return spark.table(name).select(*[F.col(f.name) for f in read_validated_orders(spark, validated_orders_path).schema.fields])


def register_partitioned_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw orders' validated dataset registered in place, read by name."""
    root = new_run_root(spark, "register")
    transform(spark, read_table(spark, tables_dir, "raw_orders"), f"{root}/validated")
    return register_partitioned_table(spark, ValidatedPaths(f"{root}/validated").orders, CURATED_DATABASE, database_location=f"{root}/catalog")


def partition_pruned_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders of June and July 2025 (by date text) from a date-partitioned
    raw zone, reading only those partitions."""
    root = new_run_root(spark, "raw-zone")
    raw = read_table(spark, tables_dir, "raw_orders").select(*RAW_TYPED_SCHEMA.fieldNames())
    write_partitioned(raw, f"{root}/raw", ["order_date"])
    return read_raw_partitions(spark, f"{root}/raw", "2025-06-01", "2025-08-01")


# DuckDB SQL stating the published tables built from raw_orders.
TRANSFORM_VALIDATED_SQL = enriched_orders_sql("raw_orders", typed=True)
REGISTER_PARTITIONED_TABLE_SQL = TRANSFORM_VALIDATED_SQL
_CUSTOMER_SQL = customer_month_summary_sql(TRANSFORM_VALIDATED_SQL)
_CATEGORY_SQL = category_month_summary_sql(TRANSFORM_VALIDATED_SQL)

LOAD_CURATED_TABLES_SQL = (
    f"SELECT 'category_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_CATEGORY_SQL}) AS g UNION ALL "
    f"SELECT 'customer_summary', CAST(count(*) AS BIGINT) FROM ({_CUSTOMER_SQL}) AS c UNION ALL "
    f"SELECT 'orders', CAST(count(*) AS BIGINT) FROM ({TRANSFORM_VALIDATED_SQL}) AS o"
)
SERVE_TOP_ORDERS_SQL = (
    f"SELECT order_id, customer_id, category, revenue FROM ({TRANSFORM_VALIDATED_SQL}) AS o "
    "ORDER BY revenue DESC, order_id, customer_id, category LIMIT 10"
)
SERVE_RANKED_CUSTOMERS_SQL = (
    f"SELECT customer_id, order_month, total_revenue FROM ({_CUSTOMER_SQL}) AS c "
    "ORDER BY total_revenue DESC, customer_id, order_month NULLS FIRST"
)
SERVE_RANKED_CATEGORIES_SQL = (
    f"SELECT category, order_month, total_revenue, order_count FROM ({_CATEGORY_SQL}) AS g "
    "ORDER BY total_revenue DESC, category NULLS FIRST, order_month NULLS FIRST"
)
# A question to the published tables, in SQL that Spark and DuckDB both read.
# The range holds only the calendar month just before, so a gap gives NULL.
CATEGORY_GROWTH_SQL = """
WITH monthly AS (
  SELECT category, order_month, sum(revenue) AS revenue,
    CAST(substring(order_month, 1, 4) AS INT) * 12 + CAST(substring(order_month, 6, 2) AS INT) AS month_no
  FROM orders WHERE order_month IS NOT NULL AND NOT isnan(revenue) GROUP BY category, order_month
), compared AS (
  SELECT category, order_month, revenue, revenue / sum(revenue) OVER (PARTITION BY order_month) AS month_share,
    sum(revenue) OVER (PARTITION BY category ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_revenue
  FROM monthly
)
SELECT *, revenue / previous_revenue AS growth FROM compared
"""

TRACE_PUBLISHED_ORDERS_SQL = (
    "SELECT _source_file, count(*) AS raw_rows, count(*) FILTER (missing) AS missing_key_rows, "
    "count(*) FILTER (NOT missing AND NOT positive) AS rejected_measure_rows, "
    "count(*) FILTER (NOT missing AND positive) AS published_rows, "
    "coalesce(sum(CAST(quantity AS DOUBLE) * unit_price) FILTER (NOT missing AND positive), 0) AS published_revenue FROM ("
    "SELECT *, order_id IS NULL OR customer_id IS NULL OR product_id IS NULL AS missing, "
    "coalesce(quantity > 0 AND unit_price > 0, false) AS positive FROM raw_orders) AS judged GROUP BY _source_file"
)
PARTITION_PRUNED_READ_SQL = (
    "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, category, _ingested_at, _source_file "
    "FROM raw_orders WHERE order_date >= '2025-06-01' AND order_date < '2025-08-01'"
)
