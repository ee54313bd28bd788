"""Cleaning, enrichment and summaries on small hand-built rows.

All order rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import Row

from orderlake.operators.summaries import category_month_summary, customer_month_summary, stage_counts
from orderlake.operators.transforms import clean_orders, enrich_orders
from orderlake.schemas import LANDING_TEXT_SCHEMA


def text_rows(spark, rows):
    return spark.createDataFrame(rows, LANDING_TEXT_SCHEMA)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_clean_drops_null_keys_and_non_positive(spark, ansi):
    df = text_rows(
        spark,
        [
            ("ORD7 ", "CUST9", "PROD2", "2025-11-30", "4", "NaN", "toys"),
            ("ORD7 ", "CUST9", "PROD2", "2025-11-30", "4", "7.25", "\ttoys"),
            ("ORD8", "CUST9", None, "2025-12-01", "1", "7.25", "toys"),
            ("ORD9", "CUST3", "PROD1", None, "6", "0.40", "sports"),
            ("ORD10", "CUST3", "PROD1", "2025-12-01", "6", "-0.40", "sports"),
            ("ORD11", "CUST3", "PROD1", "2025-12-01", "6", "0.40", None),
        ],
    )
    kept = {(r.order_id, r.unit_price, r.category) for r in clean_orders(df).collect()}
    # A padded id and a tab stay as sent; a missing date or category is no missing key.
    assert {k[0] for k in kept} >= {"ORD7 ", "ORD9", "ORD11"} and "ORD10" not in {k[0] for k in kept}
    assert ("ORD7 ", 7.25, "\tTOYS") in kept and ("ORD11", 0.4, None) in kept


@pytest.mark.parametrize(
    "text,expected",
    [("2.7", 2), (" 3 ", 3), ("+4", 4), ("0.5", None), ("abc", None), ("3e10", None), ("1e2", None), ("", None), (None, None), ("99999999999", None)],
)
def test_quantity_parsing(spark, ansi, text, expected):
    df = text_rows(spark, [("O1", "C1", "P1", "2026-01-05", text, "1.00", "food")])
    out = clean_orders(df).collect()
    if expected is None:
        assert out == []
    else:
        assert out[0].quantity == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12.5", 12.5), (" 1.99 ", 1.99), ("1e2", 100.0), ("0.004", 0.004), ("$4.99", None), ("1,299.00", None), ("", None), ("-1", None), ("0.00", None)],
)
def test_price_parsing(spark, ansi, text, expected):
    df = text_rows(spark, [("O1", "C1", "P1", "2026-01-05", "1", text, "food")])
    out = clean_orders(df).collect()
    if expected is None:
        assert out == []
    else:
        assert out[0].unit_price == pytest.approx(expected)


def test_nan_price_survives_clean(spark, ansi):
    out = clean_orders(text_rows(spark, [("O1", "C1", "P1", "2026-01-05", "1", "NaN", "food")])).collect()
    assert len(out) == 1 and math.isnan(out[0].unit_price)


def test_category_keeps_tabs_and_wide_forms(spark):
    df = text_rows(
        spark,
        [("O1", "C1", "P1", "2026-01-05", "1", "1.00", c) for c in ["\tfood", " Food ", "ＦＯＯＤ", "food "]],
    )
    cats = sorted(r.category for r in clean_orders(df).collect())
    assert cats == sorted(["\tFOOD", "FOOD", "ＦＯＯＤ", "FOOD "])


def test_empty_text_keys_stay(spark):
    df = text_rows(spark, [("", "", "", "", "1", "1.00", "")])
    assert clean_orders(df).count() == 1


@pytest.mark.parametrize(
    "date,month,year",
    [
        ("2026-01-15", "2026-01", 2026),
        ("2031-4-2", "2031-04", 2031),
        ("2025-03-01\n", "2025-03", 2025),
        ("2025-03-01 ", "2025-03", 2025),
        ("2025-07-04T09:30:00", "2025-07", 2025),
        ("2025-07-04 09:30", "2025-07", 2025),
        ("2031-02-30", None, None),
        ("20310412", None, None),
        ("04/12/2031", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_enrich_dates(spark, ansi, date, month, year):
    df = text_rows(spark, [("O1", "C1", "P1", date, "3", "10.00", "food")])
    (row,) = enrich_orders(clean_orders(df)).collect()
    assert (row.order_month, row.order_year) == (month, year)
    assert row.revenue == pytest.approx(30.0)


def test_summaries_values(spark):
    df = text_rows(
        spark,
        [
            # An order corrected from 5 to 8 units, then the correction sent again.
            ("ORD50", "CUST4", "PROD6", "2024-02-29", "5", "1.50", "garden"),
            ("ORD50", "CUST4", "PROD6", "2024-02-29", "8", "1.50", "garden"),
            ("ORD50", "CUST4", "PROD6", "2024-02-29", "8", "1.50", "garden"),
            ("ORD51", "CUST4", "PROD6", "2024-03-01", "2", "4.50", "Garden"),
            ("ORD52", "CUST5", "PROD7", "2024-02-10", "1", "6.00", "garden"),
        ],
    )
    orders = enrich_orders(clean_orders(df))
    by_customer = {(r.customer_id, r.order_month): r for r in customer_month_summary(orders).collect()}
    february = by_customer["CUST4", "2024-02"]
    assert (february.total_revenue, february.order_count, february.total_quantity) == (31.5, 1, 21)
    assert by_customer["CUST4", "2024-03"].total_revenue == 9.0 and len(by_customer) == 3
    by_category = {(r.category, r.order_month): r for r in category_month_summary(orders).collect()}
    garden = by_category["GARDEN", "2024-02"]
    assert (garden.total_revenue, garden.order_count, garden.avg_unit_price) == (37.5, 2, 2.625)
    assert by_category["GARDEN", "2024-03"].order_count == 1


def test_null_month_and_category_are_groups(spark):
    df = text_rows(
        spark,
        [("O1", "C1", "P1", "bad", "1", "1.00", None), ("O2", "C1", "P1", "bad", "1", "2.00", None)],
    )
    rows = category_month_summary(enrich_orders(clean_orders(df))).collect()
    assert rows == [Row(category=None, order_month=None, total_revenue=3.0, order_count=2, avg_unit_price=1.5)]


def test_clean_is_idempotent(spark, sf001):
    from orderlake.sources.tables import read_table

    once = clean_orders(read_table(spark, sf001, "landing_orders"))
    twice = clean_orders(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_stage_counts_match_operators(spark, sf001):
    from orderlake.sources.tables import read_table

    landing = read_table(spark, sf001, "landing_orders")
    orders = enrich_orders(clean_orders(landing))
    (row,) = stage_counts(landing).collect()
    assert row.rows_in == landing.count()
    assert row.rows_clean == orders.count()
    assert row.customer_rows == customer_month_summary(orders).count()
    assert row.category_rows == category_month_summary(orders).count()


def test_one_pass_reconciliation_equals_summary_reconciliation(spark, sf001):
    from orderlake.operators.summaries import reconcile_orders, summary_reconciliation
    from orderlake.sources.tables import read_table

    orders = enrich_orders(clean_orders(read_table(spark, sf001, "landing_orders")))
    a = {r.order_month: r for r in reconcile_orders(orders).collect()}
    b = {r.order_month: r for r in summary_reconciliation(orders, customer_month_summary(orders), category_month_summary(orders)).collect()}
    assert a.keys() == b.keys()
    for m in a:
        assert a[m].balanced == b[m].balanced
        for f in ("orders_revenue", "customer_revenue", "category_revenue"):
            x, y = a[m][f], b[m][f]
            assert (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, rel=1e-9)


def test_reconciliation_flags_unbalanced_summary(spark, sf001):
    from pyspark.sql import functions as F

    from orderlake.operators.summaries import summary_reconciliation
    from orderlake.sources.tables import read_table

    orders = enrich_orders(clean_orders(read_table(spark, sf001, "landing_orders")))
    customers = customer_month_summary(orders)
    tampered = customers.withColumn(
        "total_revenue",
        F.when(F.col("order_month") == "2025-03", F.col("total_revenue") + 1.0).otherwise(F.col("total_revenue")),
    )
    rows = {r.order_month: r.balanced for r in summary_reconciliation(orders, tampered, category_month_summary(orders)).collect()}
    assert rows["2025-03"] is False
    assert sum(1 for m, b in rows.items() if b is False) == 1 + sum(
        1 for r in summary_reconciliation(orders, customers, category_month_summary(orders)).collect() if r.balanced is False
    )


def test_small_helpers(spark):
    from orderlake.functions.parsing import null_indicator
    from orderlake.operators.profile import preview_rows, row_count
    from orderlake.operators.transforms import select_columns

    df = text_rows(spark, [("O1", None, "P1", "2026-01-05", "1", "1.00", "food"), ("O2", "C2", "P2", "2026-01-06", "2", "2.00", "toys")])
    assert [r[0] for r in df.select(null_indicator("customer_id")).collect()] == [1, 0]
    assert row_count(df).collect()[0].row_count == 2
    assert preview_rows(df, 1).count() == 1
    assert select_columns(df, "order_id", "category").columns == ["order_id", "category"]
