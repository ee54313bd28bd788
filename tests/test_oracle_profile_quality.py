"""Profiles, quality reports and order versions agree with SQL statements
of them."""

import pytest

from orderlake.operators import lineage, profile, versions
from orderlake.quality import reports
from tests.conftest import assert_same_rows

CASES = [
    (profile.distinct_values_job, profile.DISTINCT_VALUES_SQL),
    (profile.null_counts_job, profile.NULL_COUNTS_SQL),
    (profile.describe_numeric_job, profile.DESCRIBE_NUMERIC_SQL),
    (profile.value_counts_category_job, profile.VALUE_COUNTS_CATEGORY_SQL),
    (profile.date_range_job, profile.DATE_RANGE_SQL),
    (lineage.source_file_counts_job, lineage.SOURCE_FILE_COUNTS_SQL),
    (versions.duplicate_order_groups_job, versions.DUPLICATE_ORDER_GROUPS_SQL),
    (versions.latest_order_versions_job, versions.LATEST_ORDER_VERSIONS_SQL),
    (versions.upsert_latest_orders_job, versions.UPSERT_LATEST_ORDERS_SQL),
    (reports.dq_row_count_job, reports.DQ_ROW_COUNT_SQL),
    (reports.dq_column_exists_job, reports.DQ_COLUMN_EXISTS_SQL),
    (reports.dq_not_null_job, reports.DQ_NOT_NULL_SQL),
    (reports.dq_unique_job, reports.DQ_UNIQUE_SQL),
    (reports.dq_between_job, reports.DQ_BETWEEN_SQL),
    (reports.dq_regex_job, reports.DQ_REGEX_SQL),
    (reports.dq_in_set_job, reports.DQ_IN_SET_SQL),
    (reports.dq_in_set_normalized_job, reports.DQ_IN_SET_NORMALIZED_SQL),
    (reports.dq_required_keys_job, reports.DQ_REQUIRED_KEYS_SQL),
    (reports.dq_positive_job, reports.DQ_POSITIVE_SQL),
    (reports.validate_raw_basic_job, reports.VALIDATE_RAW_BASIC_SQL),
    (reports.validate_raw_suite_results_job, reports.VALIDATE_RAW_SUITE_SQL),
    (reports.dq_suite_from_rules_job, reports.DQ_SUITE_FROM_RULES_SQL),
    (reports.dq_statistics_job, reports.DQ_STATISTICS_SQL),
    (reports.dq_failed_rules_job, reports.DQ_FAILED_RULES_SQL),
    (reports.dq_result_store_job, reports.DQ_RESULT_STORE_SQL),
    (reports.dq_run_report_job, reports.DQ_RUN_REPORT_SQL),
    (reports.quarantine_violations_job, reports.QUARANTINE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_schema_profile(spark, duck, sf001):
    assert_same_rows(profile.schema_profile_job(spark, sf001), duck, profile.SCHEMA_PROFILE_SQL)


def test_profile_raw_orders(spark, duck, sf001):
    assert_same_rows(profile.profile_raw_orders_job(spark, sf001), duck, profile.PROFILE_RAW_ORDERS_SQL)


def test_approx_distinct_within_five_percent(spark, duck, sf001):
    exact = dict(duck.sql(profile.APPROX_DISTINCT_EXACT_SQL).fetchall())
    for row in profile.approx_distinct_profile_job(spark, sf001).collect():
        assert abs(row["estimate"] - exact[row["column_name"]]) <= 0.05 * exact[row["column_name"]]


def test_category_summary_approx_orders_within_five_percent(spark, duck, sf001):
    from orderlake.operators import summaries

    exact = {(r[0], r[1]): r for r in duck.sql(summaries.CATEGORY_MONTH_SUMMARY_SQL).fetchall()}
    rows = summaries.category_summary_approx_orders_job(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[(r["category"], r["order_month"])]
        assert abs(r["order_count_estimate"] - e[3]) <= 0.05 * e[3]
