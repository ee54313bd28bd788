"""Table layouts of the order zones and the retail presets."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven business columns every zone carries, in stored order.
BUSINESS_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "category",
)

# Columns that identify an order row; a row missing any of them is unusable.
KEY_COLUMNS = ("order_id", "customer_id", "product_id")

# Keys the basic gate requires: the three ids plus the order date.
REQUIRED_KEYS = ("order_id", "customer_id", "product_id", "order_date")

AUDIT_COLUMNS = ("_ingested_at", "_source_file")

# Category spellings the retail suite accepts, upper case as stored after cleaning.
RETAIL_CATEGORIES = (
    "ELECTRONICS",
    "CLOTHING",
    "FOOD",
    "FURNITURE",
    "SPORTS",
    "BOOKS",
    "TOYS",
)

# Label written to _source_file for rows that did not come from a file.
INLINE_SOURCE_LABEL = "inline_sample"

# Landing CSV rows before any typing: every business column is text.
LANDING_TEXT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in BUSINESS_COLUMNS]
)

# In-memory order rows with declared types.
TYPED_ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("order_date", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("unit_price", DoubleType(), True),
        StructField("category", StringType(), True),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("_ingested_at", TimestampType(), True),
        StructField("_source_file", StringType(), True),
    ]
)

# Raw zone written from landing CSV: text business columns plus audit columns.
RAW_TEXT_SCHEMA = StructType(LANDING_TEXT_SCHEMA.fields + AUDIT_SCHEMA.fields)

# Raw zone written from typed rows.
RAW_TYPED_SCHEMA = StructType(TYPED_ORDER_SCHEMA.fields + AUDIT_SCHEMA.fields)

# Validated orders: the conformed columns plus the enrichment columns.
VALIDATED_ORDERS_SCHEMA = StructType(
    TYPED_ORDER_SCHEMA.fields
    + [
        StructField("revenue", DoubleType(), True),
        StructField("order_month", StringType(), True),
        StructField("order_year", IntegerType(), True),
    ]
)

# Partition layout of each validated dataset.
ORDERS_PARTITIONS = ("order_year", "order_month")
SUMMARY_PARTITIONS = ("order_month",)

# Zone folder names under one root.
ZONES = ("landing", "raw", "validated", "curated")

# Dataset names in the validated and curated zones.
VALIDATED_DATASETS = ("orders", "customer_summary", "category_summary")

# Columns of each dataset as published: those it was partitioned by come last.
CURATED_SCHEMAS = {
    "orders": StructType(
        TYPED_ORDER_SCHEMA.fields
        + [
            StructField("revenue", DoubleType(), True),
            StructField("order_year", IntegerType(), True),
            StructField("order_month", StringType(), True),
        ]
    ),
    "customer_summary": StructType(
        [
            StructField("customer_id", StringType(), True),
            StructField("total_revenue", DoubleType(), True),
            StructField("order_count", LongType(), True),
            StructField("total_quantity", LongType(), True),
            StructField("order_month", StringType(), True),
        ]
    ),
    "category_summary": StructType(
        [
            StructField("category", StringType(), True),
            StructField("total_revenue", DoubleType(), True),
            StructField("order_count", LongType(), True),
            StructField("avg_unit_price", DoubleType(), True),
            StructField("order_month", StringType(), True),
        ]
    ),
}
