"""Zones, catalog, ELT runs and physical plan shapes.  Landing files here are
written by the tests with made-up order rows."""

import json
import os
import tempfile

import pytest

from orderlake.operators.serving import top_orders
from orderlake.plans.transform import transform
from orderlake.sources.zones import promote_dataset

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,category\n"


def new_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_csv(root: str, rel: str, body: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(HEADER + body)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_promote_refuses_overlap(spark):
    with pytest.raises(ValueError):
        promote_dataset(spark, "/tmp/a/b", "/tmp/a/b/c")


def test_top_orders_is_take_ordered(spark, sf001):
    from orderlake.operators.transforms import enrich_orders_job

    assert "TakeOrderedAndProject" in plan(top_orders(enrich_orders_job(spark, sf001)))


def test_no_python_udfs_in_library_plans(spark, sf001):
    from orderlake.operators import summaries, transforms

    for df in (transforms.enrich_orders_job(spark, sf001), summaries.customer_month_summary_job(spark, sf001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_key_filter_pushed_to_scan(spark, sf001):
    from orderlake.operators.transforms import clean_orders_job

    p = clean_orders_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(product_id)" in p


def test_state_merge_rewrites_only_the_buckets_it_changes(spark):
    import datetime as dt

    from orderlake.operators.versions import create_state_table, merge_into_state_table, upsert_latest

    root, table = new_root(), "orderlake_test_buckets.s"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS orderlake_test_buckets LOCATION '{root}/catalog'")
    names = "order_id string, customer_id string, product_id string, order_date string, quantity int, unit_price double, category string"

    def orders(ids, quantity, day, from_landing):  # made up for the test
        rows = [(i, "C1", "P1", None, quantity, 1.0, "food", dt.datetime(2026, 1, day), from_landing) for i in ids]
        return spark.createDataFrame(rows, f"{names}, updated_at timestamp, from_landing boolean")

    files = lambda: set(spark.table(table).inputFiles())
    stored = orders([f"O{i}" for i in range(200)], 1, 1, False)
    create_state_table(spark, table, stored, root, buckets=8)
    before, arrivals = files(), orders(["O5", "new", None], 2, 2, True)
    merged = merge_into_state_table(spark, table, arrivals, root)
    assert sorted(merged.drop("bucket").collect()) == sorted(upsert_latest(stored, arrivals).collect())
    after = files()
    assert len(before) == 8 and 1 <= len(before - after) <= 2
    for again in (arrivals, orders(["O5"], 3, 1, True), arrivals.limit(0)):
        merge_into_state_table(spark, table, again, root)
        assert files() == after


def test_a_merge_sends_each_side_to_its_join_once(spark):
    import datetime as dt

    from orderlake.operators.versions import STATE_COLUMNS, create_state_table, winning_arrivals

    root, table = new_root(), "orderlake_test_join.s"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS orderlake_test_join LOCATION '{root}/catalog'")
    # made-up order rows
    row = ("O1", "C1", "P1", None, 1, 1.0, "food", dt.datetime(2026, 1, 1), False)
    names = "order_id string, customer_id string, product_id string, order_date string, quantity int, unit_price double, category string"
    rows = spark.createDataFrame([row, row], f"{names}, updated_at timestamp, from_landing boolean").select(*STATE_COLUMNS)
    state = create_state_table(spark, table, rows, root)
    assert state.count() == 1
    changed = winning_arrivals(state.hint("merge"), rows, 16)
    assert plan(changed).count("Exchange hashpartitioning") == 2
    assert changed.count() == 0


def test_merging_an_earlier_file_again_keeps_the_later_correction(spark):
    import datetime as dt

    from orderlake.operators.versions import upsert_latest

    def order(quantity, day, from_landing):  # made up for the test
        row = ("O1", "C1", "P1", "2026-01-05", quantity, 1.0, "food", dt.datetime(2026, 1, day), from_landing)
        names = "order_id string, customer_id string, product_id string, order_date string, quantity int, unit_price double, category string"
        return spark.createDataFrame([row], f"{names}, updated_at timestamp, from_landing boolean")

    stored, early, late = order(1, 20, False), order(2, 6, True), order(3, 7, True)
    for arrivals in ([early, late], [early, late, early], [late, early]):
        state = stored
        for arrival in arrivals:
            state = upsert_latest(state, arrival)
        assert [r["quantity"] for r in state.collect()] == [3]


def test_register_refuses_overlapping_database(spark):
    from orderlake.plans.publish import register_partitioned_table

    with pytest.raises(ValueError):
        register_partitioned_table(spark, "/tmp/x/validated/orders", "orderlake_test_overlap", database_location="/tmp/x/validated")


@pytest.mark.parametrize(
    "job",
    [
        "versions.latest_order_versions_job",
        "history.order_history_job",
        "history.revenue_counted_once_job",
        "profile.distinct_values_job",
        "arrivals.hot_key_share_job",
    ],
)
def test_rows_are_dealt_out_before_they_are_grouped(spark, sf001, job):
    from importlib import import_module

    module, name = job.split(".")
    assert "REPARTITION_BY_COL" in plan(getattr(import_module(f"orderlake.operators.{module}"), name)(spark, sf001))
