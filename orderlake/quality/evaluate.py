"""Fused evaluation of rule suites.

Every row rule of every suite becomes one ``count_if`` in a single aggregate:
one scan, and one partial row per task shuffled to the final merge.  Each
column with a uniqueness rule adds one narrow aggregate, ``groupBy(value)
.count()`` over just that column, combined map-side so an id holding a third
of the table sends one partial row per task; its shuffle carries one key and
one count per distinct value and nothing else.  (Folding the row-rule counts
into that grouping would save a scan but widen the shuffle by every rule, for
every distinct id.)  The result rows of the aggregates are unioned, never
joined, and unpivoted into one row per rule.

Results may be computed per run key (``by``), for example one run per landing
file: every aggregate then groups by that key as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.quality.rules import COLUMN_EXISTS, ROW_COUNT, ROW_KINDS, UNIQUE, Rule

RESULT_COLUMNS = (
    "suite_name",
    "rule_id",
    "expectation_type",
    "column_name",
    "element_count",
    "unexpected_count",
    "success",
    "duplicate_values",
)



def _null_long() -> Column:
    return F.lit(None).cast("long")


def _result(rule: Rule, element_count: Column, unexpected: Column, success: Column, duplicates: Column | None = None) -> Column:
    duplicates = _null_long() if duplicates is None else duplicates
    return F.struct(
        F.lit(rule.suite).alias("suite_name"),
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.kind).alias("expectation_type"),
        F.lit(rule.column).cast("string").alias("column_name"),
        element_count.cast("long").alias("element_count"),
        unexpected.cast("long").alias("unexpected_count"),
        success.alias("success"),
        duplicates.cast("long").alias("duplicate_values"),
    )


def _row_count_success(rule: Rule, n: Column) -> Column:
    ok = F.lit(True)
    if rule.min_value is not None:
        ok = ok & (n >= F.lit(rule.min_value))
    if rule.max_value is not None:
        ok = ok & (n <= F.lit(rule.max_value))
    return ok


def _unique_aggregate(df: DataFrame, column: str, by: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Count rows per value of the checked column (and run key); return that
    grouping and the totals to take per run key."""
    c = F.col(f"`{column}`")
    pre = df.groupBy(*by, c.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_key").isNotNull() & (F.col("_n") > 1)
    totals = [
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).alias("_dup_rows"),
        F.count_if(dup).alias("_dup_values"),
    ]
    return pre, totals


# Rules fused into one aggregate; generated code grows with their number.
RULES_PER_PASS = 200


def evaluate_rules(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one row per rule (per run key).

    Columns are :data:`RESULT_COLUMNS` after any ``by`` columns.  A rule on a
    column the table lacks fails with a NULL unexpected_count while the other
    rules still run.  element_count is the number of rows (of the run).
    """
    if len(rules) > RULES_PER_PASS:
        passes = [rules[i : i + RULES_PER_PASS] for i in range(0, len(rules), RULES_PER_PASS)]
        return reduce(DataFrame.unionByName, (evaluate_rules(df, some, by) for some in passes))
    by = list(by)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def present(rule: Rule) -> bool:
        return rule.complete and rule.column in types

    row_rules = [r for r in rules if r.kind in ROW_KINDS and present(r)]
    unique_columns = list(dict.fromkeys(r.column for r in rules if r.kind == UNIQUE and present(r)))

    violation_counts = [F.count_if(r.violation(types[r.column])).alias(f"_v{i}") for i, r in enumerate(row_rules)]
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *violation_counts)

    rows = F.col("_rows")
    structs = []
    row_index = {id(r): i for i, r in enumerate(row_rules)}
    for r in rules:
        if r.kind == ROW_COUNT:
            structs.append(_result(r, rows, _null_long(), _row_count_success(r, rows)))
        elif r.kind == COLUMN_EXISTS:
            structs.append(_result(r, rows, _null_long(), F.lit(present(r))))
        elif not present(r):
            structs.append(_result(r, rows, _null_long(), F.lit(False)))
        elif r.kind == UNIQUE:
            continue
        else:
            v = F.col(f"_v{row_index[id(r)]}")
            structs.append(_result(r, rows, v, v == 0))

    result = agg.select(*by, F.inline(F.array(*structs))) if structs else None

    for column in unique_columns:
        pre, totals = _unique_aggregate(df, column, by)
        extra_agg = pre.groupBy(*by).agg(*totals)
        extra_structs = [
            _result(r, F.col("_rows"), F.col("_dup_rows"), F.col("_dup_rows") == 0, F.col("_dup_values"))
            for r in rules
            if r.kind == UNIQUE and present(r) and r.column == column
        ]
        extra = extra_agg.select(*by, F.inline(F.array(*extra_structs)))
        result = extra if result is None else result.unionByName(extra)

    if result is None:
        raise ValueError("a suite needs at least one rule")
    return result
