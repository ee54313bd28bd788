"""Table profiling: schema, null and distinct counts, statistics, value
frequencies and ranges.

Each profile is one aggregate over the table, whatever the number of columns,
and the single result row is turned into one row per column with
``inline(array(struct(...)))``.  Exact distinct counts use Spark's distinct
aggregation (rows are expanded once per counted column and de-duplicated
map-side before the shuffle, so a hot value costs one row per task); the
sketched variant keeps a bounded HyperLogLog++ register set per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from orderlake.sources.tables import read_table

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

SCHEMA_PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def _rows_per_column(one_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def schema_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns of each table with position (from 1), type name and nullability.

    Read from the stored schema only; no rows are scanned.
    """
    rows = [
        (name, field.name, pos, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_PROFILE_SCHEMA)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass; empty text is not NULL.

    ``count_if`` gives 0 on an empty input, where a sum would give NULL.
    """
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return _rows_per_column(
        agg,
        [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)],
    )


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct values, NULL counting as one value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0)).cast("long")


def distinct_key(c: Column, data_type: str) -> Column:
    """A text key equal for two values exactly when they are the same value:
    -0.0 and 0.0 are one number, and timestamps compare as instants."""
    if data_type in ("float", "double"):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    if data_type.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def stacked_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, distinct_count) for every column in one pass.

    Rows are unpivoted into narrow (column, value) pairs and de-duplicated:
    the distinct step is combined map-side, so a value repeated across a
    third of the table sends one pair per task, and the shuffle is keyed by
    (column, value), spreading even a hot value's column.  NULL is one value.
    Rows are dealt out by all their values first, so that no task holds the
    distinct values of a whole input split.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    dealt = df.repartition(*[distinct_key(F.col(f"`{c}`"), types[c]) for c in columns])
    pairs = dealt.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), distinct_key(F.col(f"`{c}`"), types[c]).alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return _for_every_column(counts, columns, "distinct_count")


def _for_every_column(counts: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``counts`` with a row for each column, 0 where an empty table gave none."""
    names = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(counts, "column_name", "left").select("column_name", F.coalesce(name, F.lit(0)).cast("long").alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct count per column, compared exactly, NULL counting as one."""
    return stacked_distinct_counts(df, columns)


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Sketched distinct count of non-null values per column, in bounded memory.

    Every row is unpivoted into (column, value-as-text) pairs and one
    HyperLogLog++ sketch is kept per column group: each task sends one small
    sketch per column to a single final merge, however large the table.  At
    rsd 0.01 a sketch has 16,384 registers (about 12 KB), a relative standard
    error near 0.8%.
    """
    columns = list(columns or df.columns)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.*")
    estimates = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("estimate"))
    return _for_every_column(estimates, columns, "estimate")


def _numeric_stats(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).cast("long"),
        F.avg(x),
        F.stddev_samp(x),
        F.min(x),
        F.max(x),
    ]


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per column, as doubles.

    NaN is a value: it counts, sorts above every number (so any NaN makes max
    NaN) and makes mean and stddev NaN.
    """
    aggs = []
    for i, c in enumerate(columns):
        for j, e in enumerate(_numeric_stats(c)):
            aggs.append(e.alias(f"s{i}_{j}"))
    agg = df.agg(*aggs)
    names = ("count", "mean", "stddev", "min", "max")
    return _rows_per_column(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"s{i}_{j}").alias(n) for j, n in enumerate(names)])
            for i, c in enumerate(columns)
        ],
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (NULL is a value), most frequent first.

    Counts are combined map-side, so a value holding most rows adds one
    partial count per task to the shuffle; ties are ordered by value.
    """
    return df.groupBy(column).count().orderBy(F.desc("count"), F.asc_nulls_first(column))


def date_range(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Earliest and latest non-null value, compared as text by code point."""
    c = F.col(column).cast("string")
    return df.agg(F.min(c).alias("earliest"), F.max(c).alias("latest"))


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Some n rows in no set order."""
    return df.limit(n)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, row, null and distinct counts, and numeric
    or text ranges.

    Two passes: one aggregate computes every count and range of every column
    (no distinct aggregation, so no row expansion), and the stacked distinct
    counts come from :func:`stacked_distinct_counts`.  Both results have one
    row per column and are joined on the column name.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if t in NUMERIC_TYPES:
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            mean, sd, lo, hi = (F.col(f"{p}{i}") for p in ("mean", "sd", "lo", "hi"))
        else:
            mean = sd = lo = hi = F.lit(None).cast("double")
        if t == "string":
            aggs += [F.min(c).alias(f"tlo{i}"), F.max(c).alias(f"thi{i}")]
            tlo, thi = F.col(f"tlo{i}"), F.col(f"thi{i}")
        else:
            tlo = thi = F.lit(None).cast("string")
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.col("rows").cast("long").alias("row_count"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                mean.alias("mean"),
                sd.alias("stddev"),
                lo.alias("min_number"),
                hi.alias("max_number"),
                tlo.alias("min_text"),
                thi.alias("max_text"),
            )
        )
    stats = _rows_per_column(df.agg(*aggs), structs)
    distinct = stacked_distinct_counts(df)
    return stats.join(distinct, "column_name").select(
        "position",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "mean",
        "stddev",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )


def schema_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored schemas of the landing and raw order tables."""
    return schema_profile(
        spark,
        {name: read_table(spark, tables_dir, name) for name in ("landing_orders", "raw_orders")},
    )


def distinct_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of every landing column."""
    return distinct_values(read_table(spark, tables_dir, "landing_orders"))


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every landing column."""
    return null_counts(read_table(spark, tables_dir, "landing_orders"))


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the numeric raw columns."""
    return describe_numeric(read_table(spark, tables_dir, "raw_orders"), ["quantity", "unit_price"])


def value_counts_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows per category text, most frequent first."""
    return value_counts(read_table(spark, tables_dir, "landing_orders"), "category")


def date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest landing order date text."""
    return date_range(read_table(spark, tables_dir, "landing_orders"), "order_date")


def approx_distinct_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct counts of every landing column."""
    return approx_distinct_profile(read_table(spark, tables_dir, "landing_orders"))


def profile_raw_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full column profile of the raw orders."""
    return profile_table(read_table(spark, tables_dir, "raw_orders"))


# DuckDB SQL stating the landing and raw profiles, used to test the plans.
_LANDING_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "category", "landing_file")

DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_count FROM landing_orders"
    for c in _LANDING_COLUMNS
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM landing_orders"
    for c in _LANDING_COLUMNS
)

APPROX_DISTINCT_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS estimate FROM landing_orders"
    for c in _LANDING_COLUMNS
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM raw_orders"
    for c in ("quantity", "unit_price")
)

VALUE_COUNTS_CATEGORY_SQL = "SELECT category, CAST(count(*) AS BIGINT) AS count FROM landing_orders GROUP BY category ORDER BY count DESC"

DATE_RANGE_SQL = "SELECT min(order_date) AS earliest, max(order_date) AS latest FROM landing_orders"

SCHEMA_PROFILE_SQL = (
    "SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position, "
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'BIGINT' THEN 'bigint' ELSE CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END END AS data_type, "
    "is_nullable = 'YES' AS nullable FROM information_schema.columns WHERE table_name IN ('landing_orders', 'raw_orders')"
)

_RAW_PROFILE_COLUMNS = (
    ("order_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("order_date", "string"),
    ("quantity", "int"),
    ("unit_price", "double"),
    ("category", "string"),
    ("_ingested_at", "timestamp"),
    ("_source_file", "string"),
)


def _profile_column_sql(pos: int, name: str, data_type: str) -> str:
    numeric = data_type in ("int", "double")
    x = f"CAST({name} AS DOUBLE)"
    nums = (
        f"avg({x}), stddev_samp({x}), min({x}), max({x})" if numeric else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
    )
    texts = f"min({name}), max({name})" if data_type == "string" else "CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"
    return (
        f"SELECT {pos} AS position, '{name}' AS column_name, '{data_type}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {name}) + coalesce(max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_count, "
        f"{nums}, {texts} FROM raw_orders"
    )


PROFILE_RAW_ORDERS_SQL = " UNION ALL ".join(
    _profile_column_sql(i, n, t) for i, (n, t) in enumerate(_RAW_PROFILE_COLUMNS, start=1)
)
