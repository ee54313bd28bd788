"""The SQL comparisons again on the odd copy of the tables: NULLs in every
column, repeated rows and keys, and rule declarations missing their column
or pattern."""

import os

import duckdb
import pytest

from orderlake.operators import arrivals, lineage, profile, summaries, transforms, versions
from orderlake.quality import reports
from tests.conftest import TABLES, assert_same_rows

CASES = [
    (transforms.clean_orders_job, transforms.CLEAN_ORDERS_SQL),
    (transforms.enrich_orders_job, transforms.ENRICH_ORDERS_SQL),
    (summaries.customer_month_summary_job, summaries.CUSTOMER_MONTH_SUMMARY_SQL),
    (summaries.category_month_summary_job, summaries.CATEGORY_MONTH_SUMMARY_SQL),
    (summaries.elt_stage_counts_job, summaries.ELT_STAGE_COUNTS_SQL),
    (profile.distinct_values_job, profile.DISTINCT_VALUES_SQL),
    (profile.profile_raw_orders_job, profile.PROFILE_RAW_ORDERS_SQL),
    (lineage.source_file_counts_job, lineage.SOURCE_FILE_COUNTS_SQL),
    (versions.duplicate_order_groups_job, versions.DUPLICATE_ORDER_GROUPS_SQL),
    (versions.latest_order_versions_job, versions.LATEST_ORDER_VERSIONS_SQL),
    (reports.dq_suite_from_rules_job, reports.DQ_SUITE_FROM_RULES_SQL),
    (reports.dq_statistics_job, reports.DQ_STATISTICS_SQL),
    (reports.validate_raw_basic_job, reports.VALIDATE_RAW_BASIC_SQL),
    (reports.quarantine_violations_job, reports.QUARANTINE_VIOLATIONS_SQL),
    (arrivals.hot_key_share_job, arrivals.HOT_KEY_SHARE_SQL),
]


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_duck, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_duck, sql)
