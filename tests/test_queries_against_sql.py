"""Tests that every exact query returns the same rows as its reference SQL, including edge cases."""

import pytest

from tests.support import assert_same_rows, run_sql, get_sample_data_dir
from trendloom.catalogue import discover_queries
from trendloom.plain_sql import load_statement, statement_files

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in statement_files()]
)
def test_query_matches_reference_sql(spark, odd_tables, name):
    data_dir = odd_tables
    expected = run_sql(load_statement(name), odd_tables)
    if not expected.num_rows:
        assert_same_rows(QUERIES[name](spark, data_dir), expected)
        data_dir = get_sample_data_dir("sf0.1")
        expected = run_sql(load_statement(name), data_dir)
    assert expected.num_rows, "two empty results prove nothing"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
