"""Months renewed by new landing files, against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators.summaries import category_month_summary, customer_month_summary
from orderlake.operators.transforms import clean_orders, enrich_orders
from orderlake.plans import refresh as plan
from orderlake.plans.refresh import MonthlyOrders, refresh_from_path, refresh_touched_months_job
from orderlake.schemas import CURATED_SCHEMAS, LANDING_TEXT_SCHEMA
from orderlake.session import new_run_root
from tests.conftest import assert_same_rows


def order(number, date, file, price="2.5", quantity="1"):
    return (f"ORD{number}", "CUST1", "PROD1", date, quantity, price, "books", file)


def landing(spark, rows):
    return spark.createDataFrame(rows, [*LANDING_TEXT_SCHEMA.fieldNames(), "landing_file"])


def held(zone, name):
    return sorted(map(str, zone.read(name).collect()))


def rebuilt(rows, name):
    orders = enrich_orders(clean_orders(rows))
    made = {"orders": lambda o: o, "customer_summary": customer_month_summary, "category_summary": category_month_summary}
    return sorted(map(str, made[name](orders).select(CURATED_SCHEMAS[name].fieldNames()).collect()))


@pytest.fixture
def zone(spark):
    return MonthlyOrders(spark, new_run_root(spark, "test-refresh"))


FIRST = [order(1, "2025-01-02", "a"), order(2, "2025-02-02", "a"), order(2, "2025-02-02", "a"), order(3, None, "b"), order(4, "x", "b", "0")]
SECOND = [order(1, "2025-01-02", "c"), order(5, "2025-03-01", "c"), order(6, "bad", "c"), order(7, "2025-02-01", "c", "free")]


def test_matches_sql(spark, duck, sf001):
    assert_same_rows(refresh_touched_months_job(spark, sf001), duck, plan.REFRESH_TOUCHED_MONTHS_SQL)


def test_only_touched_months_are_written_again(spark, zone):
    zone.refresh(landing(spark, FIRST))
    files = lambda: {r[0]: r[1] for r in zone.read("orders").select("order_month", F.col("_metadata.file_path")).distinct().collect()}
    before = files()
    report = {r.order_month: tuple(r)[1:] for r in zone.refresh(landing(spark, FIRST + SECOND)).collect()}
    assert report == {"2025-01": (1, 2, 5.0, True), "2025-02": (2, 2, 5.0, False), "2025-03": (0, 1, 2.5, True), None: (1, 2, 5.0, True)}
    after = files()
    assert {month for month in after if after[month] == before.get(month)} == {"2025-02"}
    for name in CURATED_SCHEMAS:
        assert held(zone, name) == rebuilt(landing(spark, FIRST + SECOND), name)


def test_files_are_taken_once(spark, zone):
    useless = landing(spark, [order(9, "2025-01-01", "empty", "0")])
    assert zone.refresh(useless).collect() == [] and held(zone, "orders") == []
    zone.refresh(landing(spark, FIRST))
    commits = spark.read.parquet(f"{zone.root}/commits").count()
    again = zone.refresh(landing(spark, FIRST).union(useless)).collect()
    assert [r.rewritten for r in again] == [False] * 3
    assert spark.read.parquet(f"{zone.root}/commits").count() == commits
    assert sorted(r[0] for r in zone.taken().collect()) == ["a", "b", "empty"]


@pytest.mark.parametrize("failing", ["customer_month_summary", "category_month_summary"])
def test_interrupted_refresh_changes_nothing_and_can_be_repeated(spark, zone, monkeypatch, failing):
    zone.refresh(landing(spark, FIRST))
    before = {name: held(zone, name) for name in CURATED_SCHEMAS}

    def stop(_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(plan, failing, stop)
        zone.refresh(landing(spark, SECOND))
    assert {name: held(zone, name) for name in CURATED_SCHEMAS} == before
    zone.refresh(landing(spark, SECOND))
    assert held(zone, "customer_summary") == rebuilt(landing(spark, FIRST + SECOND), "customer_summary")


def test_reads_only_new_files_of_a_folder(spark, monkeypatch):
    root, read = new_run_root(spark, "test-landing"), []
    rows = lambda number, month: landing(spark, [order(number, f"2025-{month}-01", "-")]).drop("landing_file").coalesce(1)
    rows(1, "01").write.option("header", True).csv(f"{root}/landing/day1")
    original = plan.read_landing_text
    monkeypatch.setattr(plan, "read_landing_text", lambda spark, paths: read.append(len(paths)) or original(spark, paths))
    assert refresh_from_path(spark, f"{root}/landing", f"{root}/monthly").count() == 1
    rows(2, "02").write.option("header", True).csv(f"{root}/landing/day2")
    months = refresh_from_path(spark, f"{root}/landing", f"{root}/monthly").collect()
    assert sorted((m.order_month, m.rewritten) for m in months) == [("2025-01", False), ("2025-02", True)]
    assert not any(m.rewritten for m in refresh_from_path(spark, f"{root}/landing", f"{root}/monthly").collect())
    assert read == [1, 1]
