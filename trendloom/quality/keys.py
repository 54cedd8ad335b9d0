"""Null and uniqueness checks for table keys, which the warehouse declares but does not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from trendloom.functions.logic import all_of
from trendloom.sources.warehouse import Warehouse

# Maps each table name to its DataFrame and key columns.
KeyedTables = Mapping[str, tuple[DataFrame, Sequence[str]]]


class QualityError(RuntimeError):
    """Raised when loaded data fails a data quality check."""


def null_key_report(tables: KeyedTables) -> DataFrame:
    """Report the null count and ``passed`` status of each key column in each table.

    Each table is scanned once. An empty table passes.
    """
    reports = []
    for name, (df, keys) in tables.items():
        null_counts = [count_if(col(key).isNull()).alias(key) for key in keys]
        counts = df.agg(
            lit(name).alias("table_name"), F.count("*").alias("row_count"), *null_counts
        )
        reports.append(
            counts.unpivot(["table_name", "row_count"], None, "key_column", "null_keys")
        )
    passed = (col("null_keys") == 0).alias("passed")
    report = reduce(DataFrame.unionByName, reports)
    return report.select("table_name", "key_column", "row_count", "null_keys", passed)


def require_no_null_keys(tables: KeyedTables) -> None:
    """Raise :class:`QualityError` if any key columns contain nulls, listing each with its count."""
    failed = null_key_report(tables).filter(~col("passed")).collect()
    if failed:
        messages = sorted(
            f"{row.table_name}.{row.key_column}: {row.null_keys}" for row in failed
        )
        raise QualityError(f"Null keys in {', '.join(messages)}")


def key_audit(tables: KeyedTables) -> DataFrame:
    """Report key uniqueness metrics for each table.

    Rows with a null in any key column are counted in ``null_keys``. The remaining rows determine
    ``distinct_keys``, ``repeated_keys`` (keys with duplicates), ``surplus_rows`` (rows beyond one
    per key) and ``most_copies`` (the maximum row count for any key).
    """
    audits = [_audit_table(name, df, keys) for name, (df, keys) in tables.items()]
    return reduce(DataFrame.unionByName, audits)


def _audit_table(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def zero_if_null(metric: Column) -> Column:
        return coalesce(metric, lit(0))

    has_key = all_of(col(key).isNotNull() for key in keys)
    rows_per_key = when(has_key, col("count"))
    key_counts = df.groupBy(*keys).count()
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        zero_if_null(F.sum("count")).alias("row_count"),
        F.count(rows_per_key).alias("distinct_keys"),
        zero_if_null(F.sum(when(~has_key, col("count")))).alias("null_keys"),
        count_if(rows_per_key > 1).alias("repeated_keys"),
        zero_if_null(F.sum(rows_per_key - 1)).alias("surplus_rows"),
        zero_if_null(F.max(rows_per_key)).alias("most_copies"),
    )


def load_report(warehouse: Warehouse, rejected_counts: Mapping[str, int]) -> DataFrame:
    """Report row, key and rejected-row counts for every warehouse table after a load."""
    tables = {
        name: (warehouse.read(name), table.key)
        for name, table in warehouse.tables.items()
    }
    cases = [
        when(col("table_name") == name, count)
        for name, count in rejected_counts.items()
    ]
    rejected_col = coalesce(*cases, lit(0)).cast("bigint").alias("rejected")
    table_stats = key_audit(tables).select(
        "table_name", "row_count", "distinct_keys", "null_keys"
    )
    return table_stats.select("*", rejected_col)
