"""Tests for the general-purpose operators against brute-force reference implementations."""

import statistics
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from tests.brute_force import find_component_roots
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from trendloom.operators import sequences
from trendloom.operators.components import connected_components
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.operators.pairs import explode_pairs, aggregate_and_chunk_lists
from trendloom.operators.ranking import histogram_median, top_per_group, value_histogram
from trendloom.session import scoped_settings

TIME_SERIES_SCHEMA = "key int, time bigint, value int"
TIME_SERIES_ROW = st.tuples(st.integers(0, 2), st.integers(-60, 60), st.integers(0, 1))
TIME_SERIES_ROWS = st.lists(TIME_SERIES_ROW, min_size=60, unique_by=lambda row: row[:2])

# Low thresholds let a few megabytes of data reproduce a cluster-scale skewed join.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(90_000, numPartitions=6).select(
        key, xxhash64("id").alias("payload")
    )
    joined_df = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.max("payload"), F.sum("count").alias("total")
    )
    with scoped_settings(spark, SIMULATED_CLUSTER_CONF):
        hot_key_df = totals_df.filter("total > 1")
        assert [row.total for row in hot_key_df.collect()] == [30_000**2]
    assert "skew=true" in get_physical_plan(hot_key_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicates_and_nulls_and_matches_unsalted_join(
    spark, how
):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).alias("key")
    facts = spark.range(9_000, numPartitions=12).select(key)
    lookup = spark.range(6_000).selectExpr("id % 5000 AS key", "id AS value")
    settings = {**SIMULATED_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}
    with scoped_settings(spark, settings):
        joined_df = salted_join(facts, lookup, ["key"], how).select(
            "*", spark_partition_id()
        )
        rows = collect_sorted_rows(joined_df)
    assert Counter(row[:-1] for row in rows) == Counter(
        collect_sorted_rows(facts.join(lookup, "key", how))
    )
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 5


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "2, Partial" in get_physical_plan(top_df)


@given(TIME_SERIES_ROWS)
def test_histogram_median_matches_exact_median(spark, rows):
    rows = rows + rows[:7]
    histogram = value_histogram(
        create_df(spark, rows, TIME_SERIES_SCHEMA), ["key"], "time"
    )
    medians = dict(histogram.groupBy("key").agg(histogram_median("time")).collect())
    rows_by_key = groupby(sorted(rows), key=lambda row: row[0])
    assert medians == {
        key: statistics.median(row[1] for row in group) for key, group in rows_by_key
    }


@given(TIME_SERIES_ROWS, st.sampled_from([7, 1, 30]))
def test_value_runs_are_independent_of_bucket_width(spark, rows, bucket_width):
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        start_rows = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        end_times = [time for _, time, _ in start_rows[1:]] + [None]
        expected += [
            (key, v, n + 1, time, end_times[n])
            for n, (_, time, v) in enumerate(start_rows)
        ]
    runs = sequences.value_runs(
        create_df(spark, rows, TIME_SERIES_SCHEMA),
        ["key"],
        "time",
        "value",
        bucket_width,
    )
    assert Counter(collect_sorted_rows(runs)) == Counter(expected)


@given(TIME_SERIES_ROWS, TIME_SERIES_ROWS)
def test_as_of_join(spark, probes, events):
    probes, events = probes + probes[:5], events + [
        (key, time, 7) for key, time, _ in events[:9]
    ]
    expected = []
    for key, time, _ in probes:
        candidates = [
            (t, value) for k, t, value in events if k == key and 0 <= time - t <= 4
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))
    left = create_df(spark, probes, TIME_SERIES_SCHEMA).drop("value")
    right = create_df(spark, events, TIME_SERIES_SCHEMA)
    joined_df = sequences.as_of_join(left, right, ["key"], "time", "value", tolerance=4)
    actual = collect_sorted_rows(joined_df.select("key", "time", "event_time", "value"))
    assert Counter(actual) == Counter(expected)


@given(TIME_SERIES_ROWS, TIME_SERIES_ROWS)
def test_count_following(spark, probes, events):
    probes, events = probes + probes[:5], events + events[:9]
    expected = []
    for key, time, value in probes:
        matches = [t for k, t, _ in events if k == key and 0 <= t - time <= 6]
        expected += (
            [(key, time, value, len(matches), min(matches), max(matches))]
            if matches
            else []
        )
    left = create_df(spark, probes, TIME_SERIES_SCHEMA)
    right = create_df(spark, events, TIME_SERIES_SCHEMA)
    counts_df = sequences.count_following(left, right, ["key"], "time", horizon=6)
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


def test_explode_pairs_handles_long_and_duplicate_lists(spark):
    lists = [
        [],
        [1],
        [1, 2],
        [1, 2],
        list(range(33)),
        list(range(34)),
        list(range(70)),
        None,
    ]
    df = create_df(spark, [(items,) for items in lists], "items array<int>")
    pairs = explode_pairs(
        aggregate_and_chunk_lists(df, "items", [], F.count("*").alias("copies")),
        "items",
    )
    pair_counts = {
        (a, b): count for a, b, count in pairs.groupBy("a", "b").sum("copies").collect()
    }
    assert pair_counts == Counter(
        pair for items in lists for pair in combinations(items or [], 2)
    )


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    chain = [(node, node + 1) for node in range(300)]
    permuted_chain = [
        (1_000 + node * 37 % 101, 1_000 + (node + 1) * 37 % 101) for node in range(90)
    ]
    edges = [
        *chain,
        *permuted_chain,
        *[(-1, -spoke) for spoke in range(1, 50)],
        (5_000, 5_000),
    ]
    actual = dict(
        connected_components(create_df(spark, edges, "a bigint, b bigint")).collect()
    )
    assert actual == {
        node: root for node, root in find_component_roots(edges).items() if node != root
    }


def test_running_aggregates_split_hot_key_into_small_buckets(spark):
    df = spark.range(86_400).select(
        lit("hot").alias("key"), "id", lit(1).alias("total")
    )
    running_totals = sequences.with_running_aggregates(
        df, ["key"], "id", 72 * 3_600, {"total": F.sum}
    )
    assert running_totals.filter("total != id + 1").isEmpty()
    assert running_totals.groupBy("bucket").count().agg(F.max("count")).first()[0] < 300
