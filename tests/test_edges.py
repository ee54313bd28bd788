"""Inputs that are easy to get wrong: headers in another order, paths written
differently, run names that look like numbers, long suites, empty tables."""

import os
import tempfile

import pytest

from orderlake.functions.parsing import order_month
from orderlake.operators.profile import approx_distinct_profile, distinct_values
from orderlake.quality.evaluate import RULES_PER_PASS, evaluate_rules
from orderlake.quality.rules import BETWEEN, MATCH_REGEX, Rule
from orderlake.sources.zones import promote_dataset


def new_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("target", ["file:{0}/a", "{0}", "{0}/a/b", "{0}/b/../a", "file:///{0}/a/"])
def test_promotion_refuses_overlapping_paths(spark, target):
    root = new_root()
    spark.range(3).write.parquet(f"{root}/a")
    with pytest.raises(ValueError):
        promote_dataset(spark, f"{root}/a", target.format(root))
    assert spark.read.parquet(f"{root}/a").count() == 3


def test_every_rule_of_a_long_suite_is_evaluated(spark):
    rules = [Rule(f"r.{i}", BETWEEN, "id", max_value=i, suite="r") for i in range(RULES_PER_PASS + 5)]
    found = {r.rule_id: r.unexpected_count for r in evaluate_rules(spark.range(10), rules).collect()}
    assert found == {f"r.{i}": max(0, 9 - i) for i in range(RULES_PER_PASS + 5)}


def test_empty_tables_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a string, b double")
    assert {tuple(r) for r in distinct_values(empty).collect()} == {("a", 0), ("b", 0)}
    assert {tuple(r) for r in approx_distinct_profile(empty).collect()} == {("a", 0), ("b", 0)}


def test_pattern_ends_before_one_newline_only(spark):
    dates = spark.createDataFrame([("2025-01-01",), ("2025-01-01\n",), ("2025-01-01\r",), ("2025-01-01 ",)], "day string")
    (row,) = evaluate_rules(dates, [Rule("r.1", MATCH_REGEX, "day", regex=r"^\d{4}-\d{2}-\d{2}$", suite="r")]).collect()
    assert row.unexpected_count == 2


def test_impossible_times_have_no_month(spark):
    dates = spark.createDataFrame([("2025-07-04 99:99",), ("2025-07-04 23:59",)], "day string")
    assert [r[0] for r in dates.select(order_month("day")).collect()] == [None, "2025-07"]
