"""Quality reports over the order tables.

Each ``*_job`` function reads its tables from a folder of Parquet tables and
returns a DataFrame.  Single-rule reports run through the same fused
evaluator as whole suites, so a rule means the same thing everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from orderlake.quality.basic import basic_checks, read_quarantine, write_quarantine
from orderlake.quality.evaluate import evaluate_rules
from orderlake.quality.rules import BETWEEN, IN_SET, MATCH_REGEX, NOT_NULL, Rule
from orderlake.quality.store import read_results, run_report, store_results
from orderlake.quality.suite import failed_rules, load_rules_table, retail_raw_suite, statistics
from orderlake.operators.transforms import price_sql
from orderlake.plans.validate import suite_run
from orderlake.schemas import BUSINESS_COLUMNS, RETAIL_CATEGORIES
from orderlake.session import new_run_root
from orderlake.sources.tables import read_table

_RULE_COLUMNS = ("column_name", "element_count", "unexpected_count", "success")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_orders")


def _suite_rule(kind: str, column: str | None):
    return next(r for r in retail_raw_suite() if r.kind == kind and r.column == column)


def column_presence(spark: SparkSession, df: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Whether each expected column exists (exact name), from the schema alone."""
    names = set(df.columns)
    schema = StructType([StructField("column_name", StringType(), False), StructField("present", BooleanType(), False)])
    return spark.createDataFrame([(c, c in names) for c in columns], schema)


def dq_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the raw orders against the suite's bounds (at least 1)."""
    rule = retail_raw_suite()[0]
    res = evaluate_rules(_raw(spark, tables_dir), [rule])
    return res.select(
        F.col("element_count").alias("row_count"),
        F.lit(rule.min_value).cast("long").alias("min_value"),
        F.lit(rule.max_value).cast("long").alias("max_value"),
        "success",
    )


def dq_column_exists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of the seven business columns in the raw orders."""
    return column_presence(spark, _raw(spark, tables_dir))


def dq_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required id columns of the raw orders."""
    rules = [r for r in retail_raw_suite() if r.kind == NOT_NULL]
    return evaluate_rules(_raw(spark, tables_dir), rules).select(*_RULE_COLUMNS)


def dq_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and values breaking order_id as a primary key in the raw orders."""
    rules = [r for r in retail_raw_suite() if r.rule_id.endswith(".11")]
    return evaluate_rules(_raw(spark, tables_dir), rules).select(*_RULE_COLUMNS, "duplicate_values")


def dq_between_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range quantity and unit_price values in the raw orders."""
    rules = [r for r in retail_raw_suite() if r.kind == BETWEEN]
    bounds = {r.column: (r.min_value, r.max_value) for r in rules}
    res = evaluate_rules(_raw(spark, tables_dir), rules)
    lo = F.create_map(*[x for c, (a, _) in bounds.items() for x in (F.lit(c), F.lit(a).cast("double"))])
    hi = F.create_map(*[x for c, (_, b) in bounds.items() for x in (F.lit(c), F.lit(b).cast("double"))])
    return res.select(
        *_RULE_COLUMNS,
        lo[F.col("column_name")].alias("min_value"),
        hi[F.col("column_name")].alias("max_value"),
    )


def dq_regex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order dates not shaped yyyy-mm-dd."""
    rule = _suite_rule(MATCH_REGEX, "order_date")
    res = evaluate_rules(_raw(spark, tables_dir), [rule])
    return res.select(*_RULE_COLUMNS, F.lit(rule.regex).alias("regex"))


def dq_in_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw categories outside the retail set, compared exactly."""
    rule = Rule("category_in_set", IN_SET, "category", value_set=RETAIL_CATEGORIES)
    return evaluate_rules(_raw(spark, tables_dir), [rule]).select(*_RULE_COLUMNS)


def dq_in_set_normalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw categories outside the retail set after cleaning normalisation."""
    rule = Rule("category_in_set", IN_SET, "category", value_set=RETAIL_CATEGORIES, normalize=True)
    return evaluate_rules(_raw(spark, tables_dir), [rule]).select(*_RULE_COLUMNS)


def dq_required_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows missing any required key, each counted once."""
    checks = basic_checks(_raw(spark, tables_dir))
    wide = checks.groupBy().agg(
        F.max(F.when(F.col("check") == "non_empty", F.col("count"))).alias("element_count"),
        F.max(F.when(F.col("check") == "required_keys", F.col("count"))).alias("unexpected_count"),
    )
    return wide.select(
        F.lit(None).cast("string").alias("column_name"),
        "element_count",
        "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def dq_positive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-positive quantities and unit prices of the raw orders."""
    checks = basic_checks(_raw(spark, tables_dir))
    n = F.max(F.when(F.col("check") == "non_empty", F.col("count")))
    q = F.max(F.when(F.col("check") == "quantity_positive", F.col("count")))
    p = F.max(F.when(F.col("check") == "unit_price_positive", F.col("count")))
    wide = checks.groupBy().agg(n.alias("n"), q.alias("q"), p.alias("p"))
    return wide.select(
        F.inline(
            F.array(
                F.struct(F.lit("quantity").alias("column_name"), F.col("n").alias("element_count"), F.col("q").alias("unexpected_count"), (F.col("q") == 0).alias("success")),
                F.struct(F.lit("unit_price").alias("column_name"), F.col("n").alias("element_count"), F.col("p").alias("unexpected_count"), (F.col("p") == 0).alias("success")),
            )
        )
    )


def dq_suite_from_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared suite evaluated on the landing rows, one row per rule."""
    rules = load_rules_table(read_table(spark, tables_dir, "quality_rules"))
    res = evaluate_rules(read_table(spark, tables_dir, "landing_orders"), rules)
    return res.select("suite_name", "rule_id", "expectation_type", *_RULE_COLUMNS)


def _raw_suite_results(spark: SparkSession, tables_dir: str, suites=None) -> DataFrame:
    rules = load_rules_table(read_table(spark, tables_dir, "quality_rules"), suites)
    return evaluate_rules(_raw(spark, tables_dir), rules)


def dq_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite: rules evaluated, passed, failed and success on the raw orders."""
    return statistics(_raw_suite_results(spark, tables_dir))


def dq_failed_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rules of the retail suite on the raw orders."""
    return failed_rules(_raw_suite_results(spark, tables_dir, ["retail_raw_suite"]))


def validate_raw_suite_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retail suite, loaded from the rules table, run on the raw orders
    and stored under a run name; the stored per-rule results read back.  The
    run fails (see :func:`orderlake.plans.validate.validate_suite`) unless
    every rule succeeds."""
    rules = load_rules_table(read_table(spark, tables_dir, "quality_rules"), ["retail_raw_suite"])
    stored = suite_run(spark, _raw(spark, tables_dir), rules, new_run_root(spark, "dq-results"), "validate_raw_suite")
    return stored.select("rule_id", "expectation_type", *_RULE_COLUMNS)


def store_landing_runs(spark: SparkSession, tables_dir: str, store_path: str) -> None:
    """Validate each landing file as its own run and store the results."""
    rules = load_rules_table(read_table(spark, tables_dir, "quality_rules"), ["retail_raw_suite"])
    landing = read_table(spark, tables_dir, "landing_orders")
    res = evaluate_rules(landing, rules, by=["landing_file"]).withColumnRenamed("landing_file", "run_id")
    store_results(res, store_path)


def dq_result_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file validation runs of the landing rows, stored and read back."""
    path = new_run_root(spark, "dq-results")
    store_landing_runs(spark, tables_dir, path)
    return read_results(spark, path)


def dq_run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite and run summary of the stored per-file validation runs."""
    path = new_run_root(spark, "dq-results")
    store_landing_runs(spark, tables_dir, path)
    return run_report(read_results(spark, path))


def quarantine_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking any basic check, labelled, from the quarantine output."""
    path = new_run_root(spark, "quarantine")
    write_quarantine(_raw(spark, tables_dir), path)
    return read_quarantine(spark, path)


def validate_raw_basic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four basic checks of the raw orders, one row per check."""
    return basic_checks(_raw(spark, tables_dir))


# DuckDB SQL stating the quality reports, used to test the fused plans.
# A Java-style '$' also matches before one final newline, so regex rules are
# also tried on the value with one trailing newline removed.
_RAW_CELLS = (
    ("order_id", "order_id", "NULL"),
    ("customer_id", "customer_id", "NULL"),
    ("product_id", "product_id", "NULL"),
    ("order_date", "order_date", "NULL"),
    ("quantity", "CAST(quantity AS VARCHAR)", "CAST(quantity AS DOUBLE)"),
    ("unit_price", "CAST(unit_price AS VARCHAR)", "unit_price"),
    ("category", "category", "NULL"),
)
_LANDING_CELLS = (
    ("order_id", "order_id", "NULL"),
    ("customer_id", "customer_id", "NULL"),
    ("product_id", "product_id", "NULL"),
    ("order_date", "order_date", "NULL"),
    ("quantity", "quantity", price_sql("quantity")),
    ("unit_price", "unit_price", price_sql("unit_price")),
    ("category", "category", "NULL"),
    ("landing_file", "landing_file", "NULL"),
)
_RAW_COLUMN_NAMES = ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "category", "_ingested_at", "_source_file")
_LANDING_COLUMN_NAMES = ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "category", "landing_file")


def suite_results_sql(table: str, cells, column_names, suites=None, run: str = "''") -> str:
    """SQL evaluating the declared rules of ``suites`` (all when None) on
    ``table``, per run key ``run``."""
    cell_sql = " UNION ALL ".join(
        f"SELECT {run} AS run_id, '{name}' AS column_name, {text} AS text_value, CAST({num} AS DOUBLE) AS num_value FROM {table}"
        for name, text, num in cells
    )
    where = "" if suites is None else "WHERE suite_name IN (" + ", ".join(f"'{s}'" for s in suites) + ")"
    present = ", ".join(f"'{c}'" for c in column_names)
    row_kinds = (
        "'expect_column_values_to_not_be_null', 'expect_column_values_to_be_between', "
        "'expect_column_values_to_match_regex', 'expect_column_values_to_be_in_set'"
    )
    return f"""
WITH cells AS ({cell_sql}),
runs AS (SELECT {run} AS run_id, count(*) AS n FROM {table} GROUP BY 1),
rules AS (SELECT * FROM quality_rules {where}),
rowrule AS (
  SELECT c.run_id, r.rule_id, count(*) FILTER (WHERE CASE r.expectation_type
      WHEN 'expect_column_values_to_not_be_null' THEN c.text_value IS NULL
      WHEN 'expect_column_values_to_be_between' THEN c.text_value IS NOT NULL AND (c.num_value IS NULL OR isnan(c.num_value)
           OR c.num_value < coalesce(r.min_value, '-inf'::DOUBLE) OR c.num_value > coalesce(r.max_value, 'inf'::DOUBLE))
      WHEN 'expect_column_values_to_match_regex' THEN c.text_value IS NOT NULL AND NOT (regexp_matches(c.text_value, r.regex)
           OR regexp_matches(regexp_replace(c.text_value, '\\n$', ''), r.regex))
      WHEN 'expect_column_values_to_be_in_set' THEN c.text_value IS NOT NULL AND NOT list_contains(r.value_set, c.text_value)
    END) AS unexpected
  FROM rules r JOIN cells c ON c.column_name = r.column_name
  WHERE r.expectation_type IN ({row_kinds})
  GROUP BY c.run_id, r.rule_id
),
uniq AS (
  SELECT g.run_id, r.rule_id, coalesce(sum(g.k) FILTER (WHERE g.k > 1), 0) AS unexpected
  FROM rules r JOIN (SELECT run_id, column_name, text_value, count(*) AS k FROM cells WHERE text_value IS NOT NULL GROUP BY ALL) g
    ON g.column_name = r.column_name
  WHERE r.expectation_type = 'expect_column_values_to_be_unique'
  GROUP BY g.run_id, r.rule_id
),
scored AS (
  SELECT x.run_id, r.suite_name, r.rule_id, r.expectation_type, r.column_name, CAST(x.n AS BIGINT) AS element_count,
    CAST(CASE
      WHEN r.expectation_type IN ('expect_table_row_count_to_be_between', 'expect_column_to_exist') THEN NULL
      WHEN r.column_name IS NULL OR r.column_name NOT IN ({present}) THEN NULL
      WHEN r.expectation_type = 'expect_column_values_to_match_regex' AND r.regex IS NULL THEN NULL
      WHEN r.expectation_type = 'expect_column_values_to_be_in_set' AND r.value_set IS NULL THEN NULL
      WHEN r.expectation_type = 'expect_column_values_to_be_unique' THEN coalesce(u.unexpected, 0)
      ELSE coalesce(rr.unexpected, 0) END AS BIGINT) AS unexpected_count
  FROM rules r CROSS JOIN runs x
  LEFT JOIN rowrule rr ON rr.rule_id = r.rule_id AND rr.run_id = x.run_id
  LEFT JOIN uniq u ON u.rule_id = r.rule_id AND u.run_id = x.run_id
)
SELECT s.*, CASE
    WHEN s.expectation_type = 'expect_table_row_count_to_be_between' THEN
      s.element_count >= coalesce(r.min_value, '-inf'::DOUBLE) AND s.element_count <= coalesce(r.max_value, 'inf'::DOUBLE)
    WHEN s.expectation_type = 'expect_column_to_exist' THEN coalesce(s.column_name IN ({present}), false)
    ELSE coalesce(s.unexpected_count = 0, false) END AS success
FROM scored s JOIN rules r USING (rule_id)
"""


_RAW_SUITE = suite_results_sql("raw_orders", _RAW_CELLS, _RAW_COLUMN_NAMES, ["retail_raw_suite"])
_RAW_ALL_SUITES = suite_results_sql("raw_orders", _RAW_CELLS, _RAW_COLUMN_NAMES)
_LANDING_PER_FILE = suite_results_sql("landing_orders", _LANDING_CELLS, _LANDING_COLUMN_NAMES, ["retail_raw_suite"], run="landing_file")

VALIDATE_RAW_SUITE_SQL = (
    f"SELECT rule_id, expectation_type, column_name, element_count, unexpected_count, success FROM ({_RAW_SUITE}) AS r"
)
DQ_SUITE_FROM_RULES_SQL = (
    "SELECT suite_name, rule_id, expectation_type, column_name, element_count, unexpected_count, success FROM ("
    f"{suite_results_sql('landing_orders', _LANDING_CELLS, _LANDING_COLUMN_NAMES)}) AS r"
)
DQ_STATISTICS_SQL = (
    "SELECT suite_name, CAST(count(*) AS BIGINT) AS evaluated, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS passed, "
    "CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed, count(*) FILTER (WHERE NOT success) = 0 AS success "
    f"FROM ({_RAW_ALL_SUITES}) AS r GROUP BY suite_name"
)
DQ_FAILED_RULES_SQL = (
    "SELECT rule_id, coalesce(column_name, 'table-level') AS \"column\", expectation_type "
    f"FROM ({_RAW_SUITE}) AS r WHERE NOT success"
)
DQ_RESULT_STORE_SQL = (
    "SELECT suite_name, rule_id, expectation_type, column_name, element_count, unexpected_count, success, run_id "
    f"FROM ({_LANDING_PER_FILE}) AS r"
)
DQ_RUN_REPORT_SQL = (
    "SELECT suite_name, run_id, CAST(count(*) AS BIGINT) AS evaluated, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS passed, "
    "CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed, count(*) FILTER (WHERE NOT success) = 0 AS success "
    f"FROM ({_LANDING_PER_FILE}) AS r GROUP BY suite_name, run_id"
)

DQ_ROW_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS min_value, CAST(NULL AS BIGINT) AS max_value, "
    "count(*) >= 1 AS success FROM raw_orders"
)
DQ_COLUMN_EXISTS_SQL = (
    "SELECT c AS column_name, c IN (SELECT column_name FROM (DESCRIBE raw_orders)) AS present FROM "
    "(SELECT unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'unit_price', 'category']) AS c) AS e"
)
DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS success FROM raw_orders"
    for c in ("order_id", "customer_id")
)
DQ_UNIQUE_SQL = (
    "WITH g AS (SELECT order_id, count(*) AS k FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT 'order_id' AS column_name, (SELECT CAST(count(*) AS BIGINT) FROM raw_orders) AS element_count, "
    "CAST(coalesce(sum(k) FILTER (WHERE k > 1), 0) AS BIGINT) AS unexpected_count, "
    "coalesce(sum(k) FILTER (WHERE k > 1), 0) = 0 AS success, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS duplicate_values FROM g"
)
DQ_BETWEEN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS element_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND (isnan(CAST({c} AS DOUBLE)) OR {c} < {lo} OR {c} > {hi})) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND (isnan(CAST({c} AS DOUBLE)) OR {c} < {lo} OR {c} > {hi})) = 0 AS success, "
    f"CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value FROM raw_orders"
    for c, lo, hi in (("quantity", 1, 10000), ("unit_price", 0.01, 100000))
)
_REGEX_MISS = (
    "order_date IS NOT NULL AND NOT (regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "OR regexp_matches(regexp_replace(order_date, '\\n$', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'))"
)
DQ_REGEX_SQL = (
    f"SELECT 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE {_REGEX_MISS}) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE {_REGEX_MISS}) = 0 AS success, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$' AS regex FROM raw_orders"
)
_SET = "('ELECTRONICS', 'CLOTHING', 'FOOD', 'FURNITURE', 'SPORTS', 'BOOKS', 'TOYS')"
DQ_IN_SET_SQL = (
    f"SELECT 'category' AS column_name, CAST(count(*) AS BIGINT) AS element_count, "
    f"CAST(count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN {_SET}) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN {_SET}) = 0 AS success FROM raw_orders"
)
DQ_IN_SET_NORMALIZED_SQL = (
    f"SELECT 'category' AS column_name, CAST(count(*) AS BIGINT) AS element_count, "
    f"CAST(count(*) FILTER (WHERE category IS NOT NULL AND upper(trim(category, ' ')) NOT IN {_SET}) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE category IS NOT NULL AND upper(trim(category, ' ')) NOT IN {_SET}) = 0 AS success FROM raw_orders"
)
_MISSING_KEYS = "(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL)"
DQ_REQUIRED_KEYS_SQL = (
    f"SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS element_count, "
    f"CAST(count(*) FILTER (WHERE {_MISSING_KEYS}) AS BIGINT) AS unexpected_count, count(*) FILTER (WHERE {_MISSING_KEYS}) = 0 AS success FROM raw_orders"
)
DQ_POSITIVE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS element_count, CAST(count(*) FILTER (WHERE {c} <= 0) AS BIGINT) AS unexpected_count, "
    f"count(*) FILTER (WHERE {c} <= 0) = 0 AS success FROM raw_orders"
    for c in ("quantity", "unit_price")
)
VALIDATE_RAW_BASIC_SQL = (
    "SELECT 'non_empty' AS \"check\", CAST(count(*) AS BIGINT) AS count, count(*) > 0 AS passed FROM raw_orders UNION ALL "
    f"SELECT 'required_keys', CAST(count(*) FILTER (WHERE {_MISSING_KEYS}) AS BIGINT), count(*) FILTER (WHERE {_MISSING_KEYS}) = 0 FROM raw_orders UNION ALL "
    "SELECT 'quantity_positive', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT), count(*) FILTER (WHERE quantity <= 0) = 0 FROM raw_orders UNION ALL "
    "SELECT 'unit_price_positive', CAST(count(*) FILTER (WHERE unit_price <= 0) AS BIGINT), count(*) FILTER (WHERE unit_price <= 0) = 0 FROM raw_orders"
)
QUARANTINE_VIOLATIONS_SQL = (
    "SELECT * FROM (SELECT *, list_filter([CASE WHEN quantity <= 0 THEN 'quantity_positive' END, "
    f"CASE WHEN {_MISSING_KEYS} THEN 'required_keys' END, CASE WHEN unit_price <= 0 THEN 'unit_price_positive' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM raw_orders) AS r WHERE len(reasons) > 0"
)
