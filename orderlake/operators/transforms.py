"""Cleaning and enrichment of order rows.

``clean_orders`` drops rows without keys, conforms the seven business columns
to their types and keeps positive measures; ``enrich_orders`` adds revenue and
calendar fields.  Both are narrow transformations (no shuffle), so Spark fuses
them with the scan into one code-generated stage, and the key filter is pushed
into the Parquet reader.  Cleaning does not deduplicate: repeated rows and ids
are kept, and rejecting them is the quality gate's job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import (
    normalize_text,
    order_month,
    order_year,
    revenue,
    to_double,
    to_int,
)
from orderlake.schemas import BUSINESS_COLUMNS, KEY_COLUMNS
from orderlake.sources.tables import read_table


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows where any key column is NULL; empty text and NULL dates stay.

    Written as plain ``IS NOT NULL`` predicates so they reach the Parquet
    scan as pushed filters.
    """
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return df.where(keep)


def conform_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep exactly the seven business columns, typed, and those named in ``keep``.

    quantity becomes int and unit_price double (text is parsed leniently,
    columns already of that type are left untouched so filters still push
    down), category is normalised, and the other columns pass through.
    """
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return df.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("order_date").cast("string").alias("order_date"),
        to_int("quantity", types["quantity"]).alias("quantity"),
        to_double("unit_price", types["unit_price"]).alias("unit_price"),
        normalize_text("category").alias("category"),
        *keep,
    )


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep rows with quantity > 0 and unit_price > 0; NULL fails, NaN passes."""
    return df.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def clean_orders(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop null keys, conform types and keep positive measures.  Columns named in
    ``keep``, such as load time and source file, stay unchanged.

    Idempotent: cleaning the output again changes nothing.
    """
    return df.transform(drop_null_keys).transform(conform_columns, keep).transform(filter_positive)


def enrich_orders(df: DataFrame) -> DataFrame:
    """Append revenue, order_month ('yyyy-MM') and order_year to every row.

    A date that does not read as a calendar day gives NULL month and year;
    the row stays.
    """
    date_type = df.schema["order_date"].dataType.simpleString()
    return df.withColumns(
        {
            "revenue": revenue("quantity", "unit_price"),
            "order_month": order_month("order_date", date_type),
            "order_year": order_year("order_date", date_type),
        }
    )


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Project the named columns."""
    return df.select(*columns)


def business_rows(df: DataFrame) -> DataFrame:
    """The seven business columns of any order table, as stored."""
    return df.select(*BUSINESS_COLUMNS)


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned landing order rows."""
    return clean_orders(read_table(spark, tables_dir, "landing_orders"))


def enrich_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned and enriched landing order rows."""
    return enrich_orders(clean_orders_job(spark, tables_dir))


# DuckDB SQL stating clean_orders and enrich_orders, used to test the Spark
# plans.  Patterns match those of orderlake.functions.parsing.
_OUTER_SPACE_SQL = r"'^\s+|\s+$'"
_DECIMAL_SQL = r"'^([+-]?[0-9]+)(\.[0-9]*)?$'"
_FLOAT_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_FLOAT_WORDS_SQL = "('nan', '+nan', '-nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')"
_DATE_SQL = r"'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$'"


def quantity_sql(expr: str) -> str:
    """SQL reading a quantity from text as parse_quantity does."""
    q = f"regexp_replace({expr}, {_OUTER_SPACE_SQL}, '', 'g')"
    return f"TRY_CAST(NULLIF(regexp_extract({q}, {_DECIMAL_SQL}, 1), '') AS INTEGER)"


def price_sql(expr: str) -> str:
    """SQL reading a double from text as parse_double does."""
    p = f"regexp_replace({expr}, {_OUTER_SPACE_SQL}, '', 'g')"
    return f"CASE WHEN regexp_matches({p}, {_FLOAT_SQL}) OR lower({p}) IN {_FLOAT_WORDS_SQL} THEN TRY_CAST({p} AS DOUBLE) END"


def cleaned_orders_sql(table: str, typed: bool) -> str:
    """SQL of the cleaned rows of ``table``; ``typed`` when quantity and
    unit_price are already numbers."""
    if typed:
        measures = "quantity, unit_price"
    else:
        measures = f"{quantity_sql('quantity')} AS quantity, {price_sql('unit_price')} AS unit_price"
    return (
        "SELECT * FROM (SELECT order_id, customer_id, product_id, order_date, "
        f"{measures}, upper(trim(category, ' ')) AS category FROM {table} "
        "WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL) AS typed "
        "WHERE quantity > 0 AND unit_price > 0"
    )


def order_date_sql(expr: str) -> str:
    """SQL reading an order date from text as order_date_value does."""
    d = f"regexp_replace({expr}, {_OUTER_SPACE_SQL}, '', 'g')"
    iso = (
        f"regexp_extract({d}, {_DATE_SQL}, 1) || '-' || lpad(regexp_extract({d}, {_DATE_SQL}, 2), 2, '0') "
        f"|| '-' || lpad(regexp_extract({d}, {_DATE_SQL}, 3), 2, '0')"
    )
    return f"CASE WHEN regexp_matches({d}, {_DATE_SQL}) THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END"


def enriched_orders_sql(table: str, typed: bool) -> str:
    """SQL of the cleaned and enriched rows of ``table``."""
    return (
        "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, category, revenue, "
        "strftime(d, '%Y-%m') AS order_month, CAST(year(d) AS INTEGER) AS order_year FROM ("
        "SELECT *, CAST(quantity AS DOUBLE) * unit_price AS revenue, "
        f"{order_date_sql('order_date')} AS d "
        f"FROM ({cleaned_orders_sql(table, typed)}) AS cleaned) AS dated"
    )


CLEAN_ORDERS_SQL = cleaned_orders_sql("landing_orders", typed=False)
ENRICH_ORDERS_SQL = enriched_orders_sql("landing_orders", typed=False)
