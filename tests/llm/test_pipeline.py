"""Every stage keeps columns of any name and gives the same documents with and without them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.store import stored
from orderlake.session import new_run_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ("block", "size", "n_words", "kept", "copies", "target", "length", "print", "a.b")


def made_up_rows():
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [" ".join(f"w{i * j % 997}" for j in range(1, 80)) for i in range(1, 40)]
    texts += [texts[0], f"{texts[1]} {passage}", f"{passage} {texts[2]}", None, "", "short"]
    return [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows", [made_up_rows(), [], [(1, None, None, None, None)]], ids=["documents", "empty", "null"])
def test_columns_pass_through_all_stages(spark, rows):
    tables = new_run_root(spark, "test-pipeline")
    spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    plain = spark.createDataFrame(rows, SCHEMA)
    own = {name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in CLASHING}
    docs = plain.withColumns(own)
    for name, stage in corpus_pipeline.STAGES:
        plain, docs = stored(stage(spark, plain, tables), "test-plain"), stored(stage(spark, docs, tables), "test-docs")
        if name == "packing":
            break
        assert docs.columns == [*SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", "), *CLASHING]
        found = docs.collect()
        assert sorted(map(str, docs.select(plain.columns).collect())) == sorted(map(str, plain.collect())), name
        assert all(row[c] == f"{c} of {row.doc_id}" for row in found for c in CLASHING), name
    places = [d.select("doc_id", "piece", "start", "length", "ids_crc32").collect() for d in (plain, docs)]
    assert sorted(places[0]) == sorted(places[1]) and bool(places[0]) == (len(rows) > 1)
