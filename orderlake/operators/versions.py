"""Order versions across landing files: duplicates, latest versions and
merging arrivals into a stored order state.

Picking one row per order is a grouped ``max`` over a struct whose leading
fields are the ordering (priority, time) and whose trailing fields are the
row itself.  Unlike a window over each order, this aggregate is combined
map-side, so an id repeated across a third of the table still reduces to one
partial row per task before the shuffle, and the winner is deterministic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import to_double, to_int
from orderlake.operators.transforms import price_sql, quantity_sql
from orderlake.schemas import BUSINESS_COLUMNS
from orderlake.session import new_run_root
from orderlake.sources.tables import read_table

_OTHER_COLUMNS = tuple(c for c in BUSINESS_COLUMNS if c != "order_id")

# from_landing tells merged arrivals from the rows the state began with.
STATE_COLUMNS = BUSINESS_COLUMNS + ("updated_at", "from_landing")

# Catalog database holding order state tables made by the jobs below.
STATE_DATABASE = "orderlake_state"

# Partitions of an order state, and the table property that records their number.
STATE_BUCKETS = 16
BUCKETS_PROPERTY = "orderlake.buckets"


def duplicate_order_groups(landing: DataFrame) -> DataFrame:
    """Order ids in more than one landing row.

    rows counts the rows; versions counts distinct combinations of the seven
    business columns (NULLs equal); files counts distinct landing files.  An
    exact re-send has one version in several files, a correction several
    versions.
    """
    version = F.struct(*[F.col(c) for c in _OTHER_COLUMNS])
    return (
        landing.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("landing_file").alias("files"),
        )
        .where(F.col("rows") > 1)
    )


def with_arrival_time(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file arrival time.

    The file table is joined without a hint: Catalyst broadcasts it while its
    estimated size is under the session's broadcast threshold and otherwise
    plans a sort-merge join, which adaptive execution splits when one file
    holds many rows.
    """
    return landing.join(files.select("landing_file", "landed_at"), "landing_file", "left")


def latest_order_versions(landing: DataFrame, files: DataFrame) -> DataFrame:
    """One row per non-null order id: its row from the latest-landed file.

    Rows are dealt out by order and file first, so that no task sorts a whole input
    split, whose rows may be many times larger in memory than on disk.
    """
    dealt = landing.where(F.col("order_id").isNotNull()).repartition("order_id", "landing_file")
    timed = with_arrival_time(dealt, files)
    best = F.max(F.struct("landed_at", "landing_file", *_OTHER_COLUMNS)).alias("w")
    return timed.groupBy("order_id").agg(best).select(
        "order_id", *[F.col(f"w.{c}").alias(c) for c in _OTHER_COLUMNS], "w.landing_file", "w.landed_at"
    )


def state_from_raw(raw: DataFrame) -> DataFrame:
    """Order state rows from raw-zone rows: typed columns and the load time."""
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    return raw.select(
        *[F.col(c) for c in ("order_id", "customer_id", "product_id", "order_date")],
        to_int("quantity", types["quantity"]).alias("quantity"),
        to_double("unit_price", types["unit_price"]).alias("unit_price"),
        F.col("category"),
        F.col("_ingested_at").alias("updated_at"),
        F.lit(False).alias("from_landing"),
    )


def arrivals_from_landing(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Landing rows as state rows: numbers read as cleaning reads them,
    updated_at the file's arrival time."""
    timed = with_arrival_time(landing, files)
    return timed.select(
        *[F.col(c) for c in ("order_id", "customer_id", "product_id", "order_date")],
        to_int("quantity", "string").alias("quantity"),
        to_double("unit_price", "string").alias("unit_price"),
        F.col("category"),
        F.col("landed_at").alias("updated_at"),
        F.lit(True).alias("from_landing"),
    )


def upsert_latest(state: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Merge arrivals into the state by order_id.

    A row from a landing file replaces any other row of its id; among rows of
    one origin the latest updated_at wins.  The state remembers each row's
    origin, and ties on time are broken by the row values, so files may be merged
    again or in any order with the same result.  Without arrivals this keeps
    the latest stored row per id.
    """
    rows = state if arrivals is None else state.select(*STATE_COLUMNS).unionByName(arrivals.select(*STATE_COLUMNS))
    rows = rows.where(F.col("order_id").isNotNull())
    best = F.max(F.struct("from_landing", "updated_at", *_OTHER_COLUMNS)).alias("w")
    return (
        rows.groupBy("order_id")
        .agg(best)
        .select("order_id", *[F.col(f"w.{c}").alias(c) for c in _OTHER_COLUMNS], "w.updated_at", "w.from_landing")
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket")


def _write_buckets(rows: DataFrame, root: str) -> str:
    """Write rows by their bucket to a new folder under ``root``."""
    path = f"{root.rstrip('/')}/merge-{uuid.uuid4().hex}"
    rows.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
    return path


def create_state_table(spark: SparkSession, table: str, rows: DataFrame, root: str, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Write the latest of ``rows`` per order as the first order state under ``root`` and register ``table`` (``database.name``) over it.

    Orders are spread over ``buckets`` partitions by a hash of their id. A merge rewrites whole
    buckets, so choose enough of them for one to stay near a gigabyte."""
    rows = upsert_latest(rows).select(*STATE_COLUMNS)
    path = _write_buckets(rows.select("*", _bucket(buckets)), root)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:t) ({columns}, bucket INT) USING parquet PARTITIONED BY (bucket) "
        f"LOCATION :p TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets)}')",
        args={"t": table, "p": path},
    )
    spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": table})
    return spark.table(table)


def winning_arrivals(state: DataFrame, arrivals: DataFrame, buckets: int) -> DataFrame:
    """The latest arrival of each order, with its bucket, where it is new to the state or replaces the stored row."""
    order = ("from_landing", "updated_at", *_OTHER_COLUMNS)
    latest = upsert_latest(arrivals).select("*", _bucket(buckets)).alias("new")
    both = latest.join(state.drop("bucket").alias("old"), "order_id", "left")
    new, old = (F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in ("new", "old"))
    return both.where(F.col("old.from_landing").isNull() | (new > old)).select("new.*")


def merge_into_state_table(spark: SparkSession, table: str, arrivals: DataFrame, root: str) -> DataFrame:
    """Merge arrivals into the order state held by catalog table ``table``.

    Only buckets in which an arrival is new or replaces a stored row are
    written again, each to a new folder under ``root``; merging the same files again writes
    nothing. When all are complete, the table's partitions are pointed at them one by one. A merge
    that stops before leaves the state as it was. One that stops between leaves each order either as before
    or merged, and merging the same files again completes it. Replaced folders are left in place for the
    caller's retention policy.
    """
    properties = spark.sql(f"SHOW TBLPROPERTIES IDENTIFIER(:t) ('{BUCKETS_PROPERTY}')", args={"t": table})
    state, buckets = spark.table(table), int(properties.first()["value"])
    changes_path = f"{root.rstrip('/')}/changes-{uuid.uuid4().hex}"
    winning_arrivals(state, arrivals, buckets).select(*state.columns).write.parquet(changes_path)
    changes = spark.read.schema(state.schema).parquet(changes_path)
    touched = sorted(r.bucket for r in changes.select("bucket").distinct().collect())
    if not touched:
        return state
    kept = state.where(F.col("bucket").isin(touched)).join(changes.select("order_id"), "order_id", "left_anti")
    path = _write_buckets(kept.unionByName(changes), root)
    known = {r.partition for r in spark.sql("SHOW PARTITIONS IDENTIFIER(:t)", args={"t": table}).collect()}
    for bucket in touched:
        partition = f"PARTITION (bucket = {bucket})"
        change = f"{partition} SET LOCATION :p" if f"bucket={bucket}" in known else f"ADD {partition} LOCATION :p"
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) {change}", args={"t": table, "p": f"{path}/bucket={bucket}"})
    spark.catalog.refreshTable(table)
    return spark.table(table)


def duplicate_order_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated order ids of the landing rows, re-sends told from corrections."""
    return duplicate_order_groups(read_table(spark, tables_dir, "landing_orders"))


def latest_order_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-landed version of every landing order."""
    return latest_order_versions(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))


def upsert_latest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed an order state table from the raw orders, merge every landing
    file into it and return the state."""
    root = new_run_root(spark, "order-state")
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc", args={"db": STATE_DATABASE, "loc": f"{root}/catalog"})
    table = f"{STATE_DATABASE}.order_state_{uuid.uuid4().hex[:8]}"
    create_state_table(spark, table, state_from_raw(read_table(spark, tables_dir, "raw_orders")), root)
    arrivals = arrivals_from_landing(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))
    return merge_into_state_table(spark, table, arrivals, root).drop("from_landing", "bucket")


# DuckDB SQL stating the version queries; ties are broken as the Spark plans
# break them (latest time, then file, then the row's values, NULL lowest).
_OTHERS_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _OTHER_COLUMNS)

DUPLICATE_ORDER_GROUPS_SQL = (
    "SELECT order_id, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT ({', '.join(_OTHER_COLUMNS)})) AS BIGINT) AS versions, "
    "CAST(count(DISTINCT landing_file) AS BIGINT) AS files "
    "FROM landing_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"
)

LATEST_ORDER_VERSIONS_SQL = (
    f"SELECT order_id, {', '.join(_OTHER_COLUMNS)}, landing_file, landed_at FROM ("
    "SELECT o.*, f.landed_at, row_number() OVER (PARTITION BY o.order_id ORDER BY f.landed_at DESC NULLS LAST, "
    f"o.landing_file DESC, {_OTHERS_DESC}) AS rn "
    "FROM landing_orders o LEFT JOIN landing_files f USING (landing_file) WHERE o.order_id IS NOT NULL) AS ranked WHERE rn = 1"
)

UPSERT_LATEST_ORDERS_SQL = (
    "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, category, updated_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY prio DESC, updated_at DESC NULLS LAST, "
    f"{_OTHERS_DESC}) AS rn FROM ("
    "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, category, _ingested_at AS updated_at, 0 AS prio "
    "FROM raw_orders WHERE order_id IS NOT NULL UNION ALL "
    f"SELECT order_id, customer_id, product_id, order_date, {quantity_sql('quantity')}, {price_sql('unit_price')}, category, "
    "f.landed_at, 1 FROM landing_orders o LEFT JOIN landing_files f USING (landing_file) WHERE order_id IS NOT NULL"
    ") AS u) AS ranked WHERE rn = 1"
)
