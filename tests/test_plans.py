"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_physical_plan, get_sample_data_dir
from trendloom.catalogue import discover_queries
from trendloom.session import scoped_settings

QUERIES = discover_queries()
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in ("trendloom.trends.queries", "trendloom.sketches.queries")
]
COSTLY_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
UNPARTITIONED_WINDOW = re.compile(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition")


def get_query_plan(spark, name: str) -> str:
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_physical_plan(QUERIES[name](spark, get_sample_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name", [*REPORT_QUERIES, "session_summary", "user_level_history"]
)
def test_plan_has_no_cross_join_row_wise_udf_or_unpartitioned_window(spark, name):
    plan = get_query_plan(spark, name)
    assert not [operator for operator in COSTLY_OPERATORS if operator in plan]
    assert not UNPARTITIONED_WINDOW.search(plan)


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "clean_social",
            "GreaterThan(num_comments,10), GreaterThanOrEqual(created_utc,",
        ),
        ("listener_retention", "EqualTo(page,NextSong)"),
        (
            "listener_retention",
            "ReadSchema: struct<page:string,ts:bigint,userid:bigint>",
        ),
        ("entity_bursts", "ReadSchema: struct<published:timestamp_ntz,ner:"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, name, expected):
    assert expected in get_query_plan(spark, name)


@pytest.mark.parametrize(
    "name",
    [
        "entity_bursts",
        "entity_lifecycle",
        "entity_daily_series",
        "news_social_lead_lag",
    ],
)
def test_time_series_query_shuffles_once_to_aggregate_and_once_by_entity(spark, name):
    assert get_query_plan(spark, name).count("Exchange") == 2
