"""Scalar column functions: text-to-number parsing, category normalisation,
calendar fields and provenance columns.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from orderlake.functions.parsing import (
    normalize_text,
    null_indicator,
    order_date_value,
    order_month,
    order_year,
    parse_double,
    parse_quantity,
    revenue,
)

__all__ = [
    "normalize_text",
    "null_indicator",
    "order_date_value",
    "order_month",
    "order_year",
    "parse_double",
    "parse_quantity",
    "revenue",
]
