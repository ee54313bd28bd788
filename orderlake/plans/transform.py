"""Raw zone to validated datasets.

The raw zone is read once: cleaned and enriched orders are written first
(partitioned by year then month), and both summaries are computed from that
written output rather than by re-reading and re-cleaning raw data.  Each
write replaces its whole dataset.  Run as a module to transform a raw zone::

    python -m orderlake.plans.transform --raw s3a://bucket/retail/raw --validated s3a://bucket/retail/validated
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from orderlake.operators.summaries import category_month_summary, customer_month_summary
from orderlake.operators.transforms import clean_orders, enrich_orders
from orderlake.schemas import ORDERS_PARTITIONS, SUMMARY_PARTITIONS, VALIDATED_ORDERS_SCHEMA
from orderlake.sources.zones import observed_rows, read_zone, read_zone_text_partitions, write_partitioned


@dataclass(frozen=True)
class ValidatedPaths:
    """Locations of the three validated datasets under one zone folder."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def customer_summary(self) -> str:
        return f"{self.root}/customer_summary"

    @property
    def category_summary(self) -> str:
        return f"{self.root}/category_summary"


def read_validated_orders(spark: SparkSession, path: str) -> DataFrame:
    """Validated orders with partition columns typed as written (int year,
    string month), NULL partitions included."""
    return read_zone(spark, path, VALIDATED_ORDERS_SCHEMA)


def transform(spark: SparkSession, raw: DataFrame, validated_root: str) -> int:
    """Write validated orders and both monthly summaries; return the orders
    rows written."""
    paths = ValidatedPaths(validated_root)
    orders = enrich_orders(clean_orders(raw))
    obs = Observation("validated_orders")
    write_partitioned(orders, paths.orders, list(ORDERS_PARTITIONS), obs)
    written = read_validated_orders(spark, paths.orders)
    write_partitioned(customer_month_summary(written), paths.customer_summary, list(SUMMARY_PARTITIONS))
    write_partitioned(category_month_summary(written), paths.category_summary, list(SUMMARY_PARTITIONS))
    return observed_rows(obs)


def transform_from_path(spark: SparkSession, raw_path: str, validated_root: str) -> int:
    """Transform the raw zone stored at ``raw_path``."""
    return transform(spark, read_zone_text_partitions(spark, raw_path), validated_root)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Clean and enrich a raw zone and summarise it by month.")
    parser.add_argument("--raw", required=True, help="raw zone path")
    parser.add_argument("--validated", required=True, help="validated zone path, replaced by this run")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlake-transform").getOrCreate()
    rows = transform_from_path(spark, args.raw, args.validated)
    logging.getLogger(__name__).warning("wrote %d orders into %s", rows, args.validated)
    return 0


if __name__ == "__main__":
    sys.exit(main())
