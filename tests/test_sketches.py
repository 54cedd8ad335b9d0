"""Tests that sketch estimates match the exact results within their error bounds."""

import datetime

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.support import collect_sorted_rows, run_sql
from trendloom.plain_sql import load_statement
from trendloom.sketches import queries
from trendloom.sketches.distinct import daily_summaries, estimate_periods
from trendloom.sketches.frequencies import heavy_hitter_entities


def assert_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that each row's leading key and count match exactly, and the rest within 5% or +/-2."""
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def generate_mentions(spark, text_expr):
    date_expr = date_add(lit(datetime.date(2016, 3, 1)), (col("id") % 7).cast("int"))
    columns = {
        "date": date_expr,
        "text": text_expr.cast("string"),
        "label": lit("ORG"),
        "title": lit(""),
    }
    return spark.range(200_000, numPartitions=9).withColumns(columns)


def test_approx_distinct_entities_and_titles_are_within_tolerance(spark, odd_tables):
    estimated = collect_sorted_rows(queries.approx_distinct_entities(spark, odd_tables))
    assert_close(
        estimated,
        collect_sorted_rows(
            run_sql(load_statement("exact_distinct_entities"), odd_tables)
        ),
    )


def test_merged_daily_sketches_do_not_double_count_entities(spark):
    summaries = daily_summaries(generate_mentions(spark, col("id") % 80_000))
    overall_df = estimate_periods(summaries).filter("period = '(all)'")
    assert_close(collect_sorted_rows(overall_df), [("(all)", 200_000, 80_000, 1)])


def test_approx_active_listeners_are_within_tolerance(spark, odd_tables):
    estimated = collect_sorted_rows(queries.approx_active_listeners(spark, odd_tables))
    assert_close(
        estimated,
        collect_sorted_rows(
            run_sql(load_statement("exact_active_listeners"), odd_tables)
        ),
    )


def test_heavy_hitter_counts_are_exact_for_low_cardinality_months(spark, odd_tables):
    exact = collect_sorted_rows(
        run_sql(load_statement("exact_monthly_counts"), odd_tables)
    )
    heavy_hitters = set(
        collect_sorted_rows(queries.approx_heavy_entities(spark, odd_tables))
    )
    assert {row for row in exact if 100 * row[3] >= row[4]} <= heavy_hitters
    assert heavy_hitters <= {row for row in exact if 200 * row[3] >= row[4]}


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    text_expr = (
        when(row_id % 100 == 0, -1).when(row_id % 3 == 0, -2).when(row_id < 1_400, -3)
    )
    heavy_hitters = heavy_hitter_entities(
        generate_mentions(spark, text_expr.otherwise(row_id))
    )
    estimates = dict(heavy_hitters.select("text", "estimate").collect())
    assert estimates == pytest.approx({"-1": 2_000, "-2": 66_000}, abs=200_000 / 500)


def test_approx_comment_quantiles_are_within_rank_error(spark, odd_tables):
    counts_by_month = dict(
        collect_sorted_rows(
            run_sql(load_statement("comment_counts_by_month"), odd_tables)
        )
    )
    actual = collect_sorted_rows(queries.approx_comment_quantiles(spark, odd_tables))
    assert sorted(row[0] for row in actual) == sorted(counts_by_month)
    for month, num_posts, num_discussed, *estimates in actual:
        comment_counts = counts_by_month[month]
        assert (num_posts, num_discussed) == (
            len(comment_counts),
            sum(count > 10 for count in comment_counts),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in comment_counts
            assert (
                sum(count <= estimate for count in comment_counts)
                >= (quantile - 0.002) * num_posts
            )
            assert (
                sum(count < estimate for count in comment_counts)
                <= (quantile + 0.002) * num_posts
            )
