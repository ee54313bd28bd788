"""Order history, revenue counted once and cohorts: against SQL, and on made-up rows worked out by hand."""

import datetime as dt

import pytest

from orderlake.operators import cohorts, history
from orderlake.schemas import BUSINESS_COLUMNS
from tests.conftest import assert_same_rows

CASES = [
    (history.order_history_job, history.ORDER_HISTORY_SQL),
    (history.revenue_counted_once_job, history.REVENUE_COUNTED_ONCE_SQL),
    (cohorts.customer_cohort_retention_job, cohorts.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def _landing(spark, rows):
    """Rows of (order_id, price, file), made up for the test."""
    full = [(order, "c1", "p1", "2025-03-09", "2", price, "toys", file) for order, price, file in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in (*BUSINESS_COLUMNS, "landing_file")))


def _files(spark, names):
    return spark.createDataFrame([(n, dt.datetime(2025, 4, i + 1)) for i, n in enumerate(names)], "landing_file string, landed_at timestamp")


def test_a_price_that_returns_starts_a_version_and_a_resend_does_not(spark):
    rows = [("o1", "5", "a"), ("o1", "5", "a"), ("o1", "5", "b"), ("o1", "7", "c"), ("o1", "5", "d"), (None, "1", "a"), ("o2", "1", "lost")]
    found = history.order_history(_landing(spark, rows), _files(spark, "abcd")).orderBy("version_no")
    got = [(r.order_id, r.version_no, r.unit_price, r.landing_file, r.valid_to and r.valid_to.day, r.is_current) for r in found.collect()]
    assert got == [("o1", 1, "5", "a", 3, False), ("o1", 2, "7", "c", 4, False), ("o1", 3, "5", "d", None, True)]


def test_an_order_corrected_to_a_bad_price_counts_only_as_published(spark):
    rows = [("o1", "5", "a"), ("o1", "-1", "b"), ("o2", "4", "a"), ("o2", "4", "b")]
    got = history.revenue_counted_once(_landing(spark, rows), _files(spark, "ab")).collect()
    assert [tuple(r) for r in got] == [("TOYS", "2025-03", 3, 26.0, 1, 8.0)]


def test_a_customer_who_skips_a_month_counts_in_the_month_of_return(spark):
    orders = spark.createDataFrame(
        [("x", "2024-12", 3.0), ("x", "2025-02", 4.0), ("x", "2025-02", float("nan")), ("y", "2024-12", 1.0), ("z", None, 9.0)],
        "customer_id string, order_month string, revenue double",
    )
    got = cohorts.customer_cohort_retention(orders).orderBy("months_later").collect()
    assert [tuple(r) for r in got] == [("2024-12", 0, 2, 2, 1.0, 4.0), ("2024-12", 2, 2, 1, 0.5, 4.0)]
