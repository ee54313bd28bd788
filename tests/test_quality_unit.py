"""Quality rules on small hand-built rows.  All rows are made up for the
tests."""

import json
import math

import pytest

from orderlake.quality import evaluate_rules
from orderlake.quality.rules import BETWEEN, IN_SET, Rule
from orderlake.schemas import RAW_TYPED_SCHEMA, TYPED_ORDER_SCHEMA


def typed(spark, rows):
    return spark.createDataFrame(rows, TYPED_ORDER_SCHEMA)


def results(df, rules):
    return {r.rule_id: r for r in evaluate_rules(df, rules).collect()}


GOOD = ("ORD1", "C1", "P1", "2026-01-05", 1, 0.01, "FOOD")


def test_range_rules_read_text_once_per_bound(spark):
    texts = spark.createDataFrame([(t,) for t in ("0", "1", "5", "9", "1e400", "NaN", "abc", "", None)], "price string")
    outside = {
        (1, 5): ["0", "9", "1e400", "NaN", "abc", ""],
        (1, None): ["0", "NaN", "abc", ""],
        (None, 5): ["9", "1e400", "NaN", "abc", ""],
        (None, None): ["NaN", "abc", ""],
    }
    for (low, high), expected in outside.items():
        broken = texts.where(Rule("r", BETWEEN, "price", min_value=low, max_value=high).violation("string"))
        assert [row.price for row in broken.collect()] == expected
        assert broken._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 2


def test_in_set_exact_and_normalized(spark):
    rows = [GOOD, ("ORD2", "C1", "P1", "2026-01-05", 1, 1.0, " food "), ("ORD3", "C1", "P1", "2026-01-05", 1, 1.0, "\tfood"), ("ORD4", "C1", "P1", "2026-01-05", 1, 1.0, None)]
    df = typed(spark, rows)
    exact = Rule("x", IN_SET, "category", value_set=("FOOD",))
    norm = Rule("y", IN_SET, "category", value_set=("FOOD",), normalize=True)
    res = results(df, [exact, norm])
    assert res["x"].unexpected_count == 2
    assert res["y"].unexpected_count == 1


def test_text_between_reads_numbers(spark):
    from orderlake.quality.rules import BETWEEN
    from orderlake.schemas import LANDING_TEXT_SCHEMA

    df = spark.createDataFrame([(None, None, None, None, q, None, None) for q in ["2.7", " 3 ", "abc", "", "3e10", None]], LANDING_TEXT_SCHEMA)
    r = results(df, [Rule("q", BETWEEN, "quantity", min_value=1, max_value=10000)])["q"]
    assert r.unexpected_count == 3
    assert not math.isnan(r.element_count)


def test_raw_schema_has_audit_columns():
    assert RAW_TYPED_SCHEMA.fieldNames()[-2:] == ["_ingested_at", "_source_file"]
