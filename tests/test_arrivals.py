"""Arrival reports: re-sent files against a brute-force multiset comparison,
lateness and spellings against SQL statements of them."""

from collections import Counter

from orderlake.operators import arrivals
from orderlake.schemas import BUSINESS_COLUMNS
from orderlake.sources.tables import read_table
from tests.conftest import assert_same_rows


def brute_force_resends(spark, sf001):
    rows = read_table(spark, sf001, "landing_orders").select("landing_file", *BUSINESS_COLUMNS).collect()
    landed = {r.landing_file: r.landed_at for r in read_table(spark, sf001, "landing_files").collect()}
    per_file = {}
    for r in rows:
        per_file.setdefault(r.landing_file, Counter())[tuple(r)[1:]] += 1
    found = set()
    names = sorted(per_file, key=lambda f: (landed[f], f))
    for i, f in enumerate(names):
        for g in names[:i]:
            if per_file[f] == per_file[g]:
                found.add((f, min((n for n in names if per_file[n] == per_file[f]), key=lambda n: (landed[n], n))))
                break
    return found


def test_resent_files_match_brute_force(spark, sf001):
    got = {(r.landing_file, r.original_file) for r in arrivals.resent_landing_files_job(spark, sf001).collect()}
    assert got == brute_force_resends(spark, sf001)
    assert got


def test_resent_files_on_made_up_rows(spark):
    # made-up landing rows: b.csv re-sends a.csv in another order, c.csv differs by where a NULL sits
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType
    import datetime as dt

    schema = StructType([StructField(c, StringType()) for c in (*BUSINESS_COLUMNS, "landing_file")])
    r1 = ("O1", "C1", "P1", "2026-01-05", "1", "1.00", None)
    r2 = ("O2", None, "P1", "2026-01-05", "1", "1.00", "food")
    r3 = ("O2", "food", "P1", "2026-01-05", "1", "1.00", None)
    landing = spark.createDataFrame(
        [(*r1, "a.csv"), (*r2, "a.csv"), (*r2, "b.csv"), (*r1, "b.csv"), (*r1, "c.csv"), (*r3, "c.csv")], schema
    )
    files = spark.createDataFrame(
        [(f, dt.datetime(2026, 1, d)) for f, d in (("a.csv", 1), ("b.csv", 3), ("c.csv", 2))],
        StructType([StructField("landing_file", StringType()), StructField("landed_at", TimestampType())]),
    )
    got = [(r.landing_file, r.original_file) for r in arrivals.resent_landing_files(landing, files).collect()]
    assert got == [("b.csv", "a.csv")]


def test_late_order_rows(spark, duck, sf001):
    assert_same_rows(arrivals.late_order_rows_job(spark, sf001), duck, arrivals.LATE_ORDER_ROWS_SQL)


def test_category_spelling_variants(spark, duck, sf001):
    assert_same_rows(arrivals.category_spelling_variants_job(spark, sf001), duck, arrivals.CATEGORY_SPELLING_VARIANTS_SQL)


def test_hot_key_share(spark, duck, sf001):
    assert_same_rows(arrivals.hot_key_share_job(spark, sf001), duck, arrivals.HOT_KEY_SHARE_SQL)


def test_file_arrival_delay(spark, sf001):
    from orderlake.sources.tables import read_table

    out = {r.landing_file: r for r in arrivals.file_arrival_delay_job(spark, sf001).collect()}
    files = read_table(spark, sf001, "landing_files").collect()
    assert set(out) == {f.landing_file for f in files}
    resent = {r.landing_file: r.original_file for r in arrivals.resent_landing_files_job(spark, sf001).collect()}
    for f in files:
        r = out[f.landing_file]
        day = f.landing_file.split("/")[2]
        assert str(r.path_day) == day
        assert r.delay_days == (f.landed_at.date() - r.path_day).days
        assert r.resends == resent.get(f.landing_file)
    total = read_table(spark, sf001, "landing_orders").count()
    assert sum(r.rows for r in out.values()) == total
