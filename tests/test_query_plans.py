"""Test physical plan properties that cannot be verified from query results alone."""

from datetime import date

import pytest

from tracklake.cli import QUERIES
from tracklake.plans import queries
from tracklake.sources.responses import rejected_responses
from tracklake.sources.tables import read_table


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    ("name", "endpoints"),
    [
        ("artist_profiles", 1),
        ("playlist_items", 1),
        ("playlist_completeness", 1),
        ("name_resolution_audit", 2),
    ],
)
def test_each_body_is_parsed_once(spark, small_dir, name, endpoints):
    plan = final_plan(QUERIES[name](spark, small_dir))
    assert plan.count("from_json(") == endpoints
    assert "EqualTo(status,200), EqualTo(endpoint," in plan


def test_all_endpoints_are_validated_in_one_scan(spark, small_dir):
    assert (
        final_plan(
            rejected_responses(read_table(spark, small_dir, "api_responses"))
        ).count("FileScan")
        == 1
    )
