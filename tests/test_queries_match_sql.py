"""Compare every query expressible in SQL with its DuckDB reference, on both typical and dirty data."""

import pytest

from tests.helpers import assert_tables_equal, run_duckdb
from tracklake.analytics import duckdb_sql as analytics
from tracklake.cli import QUERIES
from tracklake.graph import duckdb_sql as graph
from tracklake.layers import duckdb_sql as layers
from tracklake.plans import duckdb_sql as plans
from tracklake.quality import duckdb_sql as quality
from tracklake.streaming import duckdb_sql as streaming

pytestmark = pytest.mark.sweep

REFERENCE_SQL = {
    constant_name.removesuffix("_SQL").lower(): sql
    for module in (layers, plans, quality, analytics, graph, streaming)
    for constant_name, sql in vars(module).items()
    if constant_name.endswith("_SQL")
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, small_dir).toArrow(),
        run_duckdb(small_dir, REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_dirty_data_in_non_utc_timezone(
    spark, awkward_dir, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    result_df = QUERIES[name](spark, awkward_dir)
    assert_tables_equal(
        result_df.toArrow(), run_duckdb(awkward_dir, REFERENCE_SQL[name])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
