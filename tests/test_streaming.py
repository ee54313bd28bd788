"""Streams over landing files written by the tests (made-up order rows):
restarts, re-sent copies and replayed batches."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from orderlake.streaming.ingest import start_ingest

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,category\n"
FILES = {
    "d1/a.csv": 'O1,C1,P1,2026-01-05,2,10.00,food\nO2,C1,P2,2026-01-06,1,5.50,"toys, games"\n,C9,P9,2026-01-06,1,1.00,food\n',
    "d2/b.csv": 'O3,C2,P1,2026-02-01,3,2.00, Food \nO1,C1,P1,2026-01-05,2,10.00,food\nO4,"",P1,bad-date,1,NaN,""\n',
}
LATER = {
    "d3/c.csv": "O5,C2,P3,2025-12-31,1,7.25,books\n",
    "d3/a-again.csv": FILES["d1/a.csv"],
}


def write(root, files):
    for rel, body in files.items():
        path = os.path.join(root, "landing", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(HEADER + body)


def rows(df):
    def plain(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else (round(v, 9) if isinstance(v, float) else v)

    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


def run_once(query):
    query.awaitTermination()
    query.stop()


def test_ingest_stream_takes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(root, FILES)
    run_once(start_ingest(spark, f"{root}/landing", f"{root}/raw", f"{root}/ck"))
    run_once(start_ingest(spark, f"{root}/landing", f"{root}/raw", f"{root}/ck"))
    write(root, LATER)
    run_once(start_ingest(spark, f"{root}/landing", f"{root}/raw", f"{root}/ck"))
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.count() == 3 + 3 + 1 + 3
    per_file = {r._source_file.rsplit("/", 1)[1]: r["count"] for r in raw.groupBy("_source_file").count().collect()}
    assert per_file == {"a.csv": 3, "b.csv": 3, "c.csv": 1, "a-again.csv": 3}
    times = raw.groupBy("_source_file").agg(F.count_distinct("_ingested_at").alias("n"))
    assert times.where(F.col("n") > 1).count() == 0


def test_ingest_stream_leaves_one_file_per_date(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = "".join(f"O{i},C{i},P1,2026-01-0{i % 3 + 1},1,2.00,food\n" for i in range(300))
    write(root, {"d1/many.csv": orders})
    run_once(start_ingest(spark, f"{root}/landing", f"{root}/raw", f"{root}/ck"))
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.count() == 300 and len(raw.inputFiles()) == 3
