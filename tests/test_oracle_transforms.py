"""Cleaning, enrichment and summaries agree with SQL statements of them."""

from orderlake.operators import summaries, transforms
from tests.conftest import assert_same_rows


def test_clean_orders(spark, duck, sf001):
    assert_same_rows(transforms.clean_orders_job(spark, sf001), duck, transforms.CLEAN_ORDERS_SQL)


def test_enrich_orders(spark, duck, sf001):
    assert_same_rows(transforms.enrich_orders_job(spark, sf001), duck, transforms.ENRICH_ORDERS_SQL)


def test_customer_month_summary(spark, duck, sf001):
    assert_same_rows(summaries.customer_month_summary_job(spark, sf001), duck, summaries.CUSTOMER_MONTH_SUMMARY_SQL)


def test_category_month_summary(spark, duck, sf001):
    assert_same_rows(summaries.category_month_summary_job(spark, sf001), duck, summaries.CATEGORY_MONTH_SUMMARY_SQL)


def test_elt_stage_counts(spark, duck, sf001):
    assert_same_rows(summaries.elt_stage_counts_job(spark, sf001), duck, summaries.ELT_STAGE_COUNTS_SQL)


def test_summary_reconciliation(spark, duck, sf001):
    assert_same_rows(summaries.summary_reconciliation_job(spark, sf001), duck, summaries.SUMMARY_RECONCILIATION_SQL)
