"""Published tables and serving queries agree with SQL statements of them."""

import pytest

from orderlake.plans import publish
from tests.conftest import assert_same_rows

# DuckDB takes a column for free of NaN from its Parquet statistics, which leave NaN out; the casts through text hide them.
GROWTH_SQL = (
    "WITH orders AS (SELECT * REPLACE (CAST(CAST(revenue AS VARCHAR) AS DOUBLE) AS revenue) "
    f"FROM ({publish.TRANSFORM_VALIDATED_SQL}) AS o) SELECT * FROM ({publish.CATEGORY_GROWTH_SQL}) AS g"
)

CASES = [
    (publish.transform_validated_job, publish.TRANSFORM_VALIDATED_SQL, False),
    (publish.register_partitioned_table_job, publish.REGISTER_PARTITIONED_TABLE_SQL, False),
    (publish.load_curated_tables_job, publish.LOAD_CURATED_TABLES_SQL, False),
    (publish.serve_top_orders_job, publish.SERVE_TOP_ORDERS_SQL, True),
    (publish.serve_ranked_customers_job, publish.SERVE_RANKED_CUSTOMERS_SQL, False),
    (publish.serve_ranked_categories_job, publish.SERVE_RANKED_CATEGORIES_SQL, False),
    (publish.trace_published_orders_job, publish.TRACE_PUBLISHED_ORDERS_SQL, False),
    (publish.sql_category_growth_job, GROWTH_SQL, False),
    (publish.partition_pruned_read_job, publish.PARTITION_PRUNED_READ_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), duck, sql, ordered=ordered)


def test_serve_preview_rows_belong_to_the_table(spark, duck, sf001):
    preview = publish.serve_preview_orders_job(spark, sf001)
    rows = preview.collect()
    assert len(rows) == 10
    table = spark.table(f"{publish.CURATED_DATABASE}.orders")
    assert preview.exceptAll(table).count() == 0
