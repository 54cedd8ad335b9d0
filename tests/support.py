"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom.sources.tables import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(pa_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa_schema)


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values so rounding errors cannot affect order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that two results have the same columns, scalar types and rows, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names, actual.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(left.type) or left.type == right.type, (left, right)
    for left, right in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert all(map(_values_match, left, right)), (left, right)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()
