"""How landing files arrive: whole files sent again, rows dated long before
their file, and the spellings categories arrive in.

Each report is a grouped aggregate over the landing rows, combined map-side,
so a file or category holding a third of all rows costs one partial row per
task.  Files are compared through per-file fingerprints, never pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import normalize_text, order_date_value
from orderlake.operators.transforms import order_date_sql
from orderlake.operators.versions import with_arrival_time
from orderlake.schemas import BUSINESS_COLUMNS, RETAIL_CATEGORIES
from orderlake.sources.tables import read_table

# The day in a landing path such as landing/retail/2025-06-14/orders-7.csv.
_PATH_DAY = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"

# Lateness buckets in days between a row's order date and its file's day.
LATENESS_BUCKETS = ("after_file_day", "same_day", "1-7", "8-30", "31-365", "over_365", "unreadable")


def _row_hashes(columns) -> tuple[Column, Column]:
    """Two independent hashes of a row.  Each value is hashed with its NULL
    flag, so rows that differ only in where a NULL sits hash apart."""
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts), F.hash(*parts)


def file_fingerprints(landing: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Per landing file: row count and two order-independent sums of row
    hashes, a fingerprint of the file's rows as a multiset."""
    h64, h32 = _row_hashes(columns)
    return landing.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h64.cast("decimal(38,0)")).alias("_h64"),
        F.sum(h32.cast("decimal(38,0)")).alias("_h32"),
    )


def resent_landing_files(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Landing files whose rows are exactly those of an earlier-landed file.

    Files are grouped by fingerprint; the earliest-landed file of each group
    is the original and every later one is reported with it.
    """
    prints = with_arrival_time(file_fingerprints(landing), files)
    key = ["rows", "_h64", "_h32"]
    first = prints.groupBy(*key).agg(F.min(F.struct("landed_at", "landing_file")).alias("_first"))
    return (
        prints.join(first, key)
        .where(F.col("landing_file") != F.col("_first.landing_file"))
        .select(
            "landing_file",
            F.col("_first.landing_file").alias("original_file"),
            "rows",
            "landed_at",
            F.col("_first.landed_at").alias("original_landed_at"),
        )
    )


def lateness_bucket(order_day: Column, file_day: Column) -> Column:
    """Bucket of days from the order date to the file's day."""
    days = F.datediff(file_day, order_day)
    return (
        F.when(days.isNull(), F.lit("unreadable"))
        .when(days < 0, F.lit("after_file_day"))
        .when(days == 0, F.lit("same_day"))
        .when(days <= 7, F.lit("1-7"))
        .when(days <= 30, F.lit("8-30"))
        .when(days <= 365, F.lit("31-365"))
        .otherwise(F.lit("over_365"))
    )


def late_order_rows(landing: DataFrame) -> DataFrame:
    """Rows per landing file and lateness bucket: how far each row's order
    date lies before the day in its file's path."""
    file_day = F.call_function("try_to_date", F.regexp_extract("landing_file", _PATH_DAY, 1), F.lit("yyyy-MM-dd"))
    return (
        landing.withColumn("lateness", lateness_bucket(order_date_value("order_date"), file_day))
        .groupBy("landing_file", "lateness")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def category_spelling_variants(landing: DataFrame) -> DataFrame:
    """Every stored category spelling with its cleaned form, whether that is
    a retail category, and its rows."""
    return (
        landing.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("cleaned_category", normalize_text("category"))
        .withColumn("in_retail_set", F.col("cleaned_category").isin(*RETAIL_CATEGORIES))
        .select("category", "cleaned_category", "in_retail_set", "rows")
    )


def hot_key_share(landing: DataFrame, key_columns=("customer_id", "landing_file", "order_id")) -> DataFrame:
    """Per key column and order month: the most frequent key value, its rows,
    all rows of the month and its share of them.

    Tells where one customer, file or id concentrates the month's rows, the
    skew every grouping of that key must survive.  Counting is a map-side
    combined ``groupBy``; the top value per month is a ``max`` over
    (rows, value), so ties go to the larger value and no window is used.
    NULL keys and NULL months are values of their own.  Rows are dealt out by
    all keys first, so that no task holds the counts of a whole input split.
    """
    month = F.date_format(order_date_value("order_date"), "yyyy-MM")
    dealt = landing.select("order_date", *key_columns).repartition(*key_columns)
    pairs = dealt.select(
        month.alias("order_month"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("value")) for c in key_columns])).alias("k"),
    ).select("k.key_column", "order_month", "k.value")
    counts = pairs.groupBy("key_column", "order_month", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy("key_column", "order_month")
        .agg(F.max(F.struct("n", "value")).alias("top"), F.sum("n").alias("rows"))
        .select(
            "key_column",
            "order_month",
            F.col("top.value").alias("top_value"),
            F.col("top.n").alias("top_rows"),
            F.col("rows").cast("long").alias("rows"),
            (F.col("top.n") / F.col("rows")).alias("share"),
        )
    )


def hot_key_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly concentration of landing rows on one customer, file or id."""
    return hot_key_share(read_table(spark, tables_dir, "landing_orders"))


def file_arrival_delay(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file: the day in its path, when it landed, the whole days
    between the two, and the earlier file it re-sends, if any.

    Everything is at file grain: one fingerprint aggregate over the rows,
    then joins of per-file tables.
    """
    resent = resent_landing_files(landing, files).select("landing_file", "original_file")
    path_day = F.call_function("try_to_date", F.regexp_extract("landing_file", _PATH_DAY, 1), F.lit("yyyy-MM-dd"))
    rows = landing.groupBy("landing_file").agg(F.count(F.lit(1)).alias("rows"))
    return (
        with_arrival_time(rows, files)
        .join(resent, "landing_file", "left")
        .select(
            "landing_file",
            path_day.alias("path_day"),
            "landed_at",
            F.datediff(F.to_date("landed_at"), path_day).alias("delay_days"),
            "rows",
            F.col("original_file").alias("resends"),
        )
    )


def file_arrival_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of every landing file, re-sent copies marked."""
    return file_arrival_delay(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))


def resent_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that re-send an earlier file whole."""
    return resent_landing_files(read_table(spark, tables_dir, "landing_orders"), read_table(spark, tables_dir, "landing_files"))


def late_order_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of landing rows against their file's day."""
    return late_order_rows(read_table(spark, tables_dir, "landing_orders"))


def category_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category spellings and what cleaning makes of them."""
    return category_spelling_variants(read_table(spark, tables_dir, "landing_orders"))


# DuckDB SQL stating the lateness and spelling reports.
def _late_sql() -> str:
    file_day = "TRY_CAST(regexp_extract(landing_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"
    days = f"date_diff('day', {order_date_sql('order_date')}, {file_day})"
    bucket = (
        f"CASE WHEN {days} IS NULL THEN 'unreadable' WHEN {days} < 0 THEN 'after_file_day' WHEN {days} = 0 THEN 'same_day' "
        f"WHEN {days} <= 7 THEN '1-7' WHEN {days} <= 30 THEN '8-30' WHEN {days} <= 365 THEN '31-365' ELSE 'over_365' END"
    )
    return f"SELECT landing_file, {bucket} AS lateness, CAST(count(*) AS BIGINT) AS rows FROM landing_orders GROUP BY ALL"


LATE_ORDER_ROWS_SQL = _late_sql()

CATEGORY_SPELLING_VARIANTS_SQL = (
    "SELECT category, upper(trim(category, ' ')) AS cleaned_category, "
    "upper(trim(category, ' ')) IN ('ELECTRONICS', 'CLOTHING', 'FOOD', 'FURNITURE', 'SPORTS', 'BOOKS', 'TOYS') AS in_retail_set, "
    "CAST(count(*) AS BIGINT) AS rows FROM landing_orders GROUP BY category"
)

HOT_KEY_SHARE_SQL = " UNION ALL ".join(
    "SELECT key_column, order_month, top_value, top_rows, rows, top_rows / rows AS share FROM ("
    "SELECT key_column, order_month, value AS top_value, n AS top_rows, sum(n) OVER (PARTITION BY order_month) AS rows, "
    "row_number() OVER (PARTITION BY order_month ORDER BY n DESC, value DESC NULLS LAST) AS rn FROM ("
    f"SELECT '{c}' AS key_column, strftime({order_date_sql('order_date')}, '%Y-%m') AS order_month, {c} AS value, "
    "CAST(count(*) AS BIGINT) AS n FROM landing_orders GROUP BY ALL) AS c) AS r WHERE rn = 1"
    for c in ("customer_id", "landing_file", "order_id")
)
