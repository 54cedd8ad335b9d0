"""Tests for partitioned datasets, batch tables and warehouse tables."""

import os
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import create_df, collect_sorted_rows
from trendloom.operators.lineage import Scratch, with_row_index
from trendloom.session import unique_name
from trendloom.sources.batches import BatchTable, get_latest_rows
from trendloom.sources.partitioned import (
    MONTHLY_PARTITION_COLUMNS,
    PartitionedDataset,
    rebalance_by_keys,
)
from trendloom.sources.warehouse import (
    ConstraintError,
    Database,
    Field,
    Table,
    Warehouse,
)

PEOPLE_TABLE = Table(
    "people", (Field("id", "int", required=True), Field("name", width=3)), key=("id",)
)
MONTHLY_SCHEMA = "title string, year int, month int"


def people(spark, *rows):
    return create_df(spark, rows, "number bigint, called string")


def test_dataset_requires_explicit_overwrite(spark, tmp_path):
    dataset = PartitionedDataset(
        spark, str(tmp_path / "titles"), MONTHLY_SCHEMA, MONTHLY_PARTITION_COLUMNS
    )
    dataset.write(create_df(spark, [("old", 2016, 1)], MONTHLY_SCHEMA))
    new_df = create_df(spark, [("new", 2016, 2)], MONTHLY_SCHEMA)
    with pytest.raises(AnalysisException, match="already exists"):
        dataset.write(new_df)
    dataset.write(new_df, overwrite=True)
    assert collect_sorted_rows(dataset.read()) == [("new", 2016, 2)]


def test_replace_overwrites_or_clears_only_listed_partitions(spark, tmp_path):
    dataset = PartitionedDataset(
        spark, str(tmp_path / "titles"), MONTHLY_SCHEMA, MONTHLY_PARTITION_COLUMNS
    )
    dataset.write(
        create_df(spark, [("old", 2016, month) for month in (1, 2, 3)], MONTHLY_SCHEMA)
    )
    january_files = list(tmp_path.glob("titles/*/month=1/*"))
    dataset.replace(
        [(2016, 2), (2016, 3), (2016, 4)],
        create_df(spark, [("new", 2016, 2)], MONTHLY_SCHEMA),
    )
    assert collect_sorted_rows(dataset.read()) == [("new", 2016, 2), ("old", 2016, 1)]
    assert list(tmp_path.glob("titles/*/month=1/*")) == january_files


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    def open_table() -> BatchTable:
        return BatchTable(spark, str(tmp_path), "number bigint, called string")

    assert collect_sorted_rows(open_table().read()) == []
    open_table().write(0, people(spark, (1, "a"), (2, "b")))
    open_table().write(0, people(spark, (9, "repeat")))
    open_table().write(1, people(spark, (9, "interrupted")))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(open_table().read()) == [(1, "a", 0), (2, "b", 0)]
    open_table().write(1, people(spark, (2, None)))
    assert collect_sorted_rows(get_latest_rows(open_table().read(), ["number"])) == [
        (1, "a"),
        (2, None),
    ]
    assert open_table().read(before=1).count() == 2


def test_load_maps_columns_by_position_and_overwrites_or_appends(spark):
    warehouse = Warehouse.fresh(spark, [PEOPLE_TABLE])
    warehouse.load("people", people(spark, (1, "a")))
    warehouse.load("people", people(spark, (1, "a"), (2, None)), "append")
    assert warehouse.read("people").dtypes == [("id", "int"), ("name", "string")]
    assert collect_sorted_rows(warehouse.read("people")) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
    tied_df = people(spark, (3, "z"), (5, "b"), (4, "b"))
    warehouse.load("people", tied_df, limit=1, order_by=["name"])
    assert collect_sorted_rows(warehouse.read("people")) == [(4, "b")]


def test_constraint_violation_leaves_table_unchanged(spark):
    warehouse = Warehouse.fresh(spark, [PEOPLE_TABLE])
    warehouse.load("people", people(spark, (1, "a")))
    with pytest.raises(ConstraintError, match="id is null, name is over 3"):
        warehouse.load("people", people(spark, (None, "a"), (2, "long")))
    assert collect_sorted_rows(warehouse.read("people")) == [(1, "a")]


def test_warehouse_rejects_invalid_table_load_mode_and_schema_name(spark, tmp_path):
    warehouse = Warehouse.fresh(spark, [PEOPLE_TABLE])
    with pytest.raises(ValueError, match="Unknown table"):
        warehouse.read("persons")
    with pytest.raises(ValueError, match="Unknown load mode"):
        warehouse.load("people", people(spark), "merge")
    with pytest.raises(ValueError, match="not a valid schema name"):
        Warehouse(spark, "a`b", str(tmp_path), [PEOPLE_TABLE])


def test_relative_location_resolves_against_current_directory(spark, tmp_path):
    warehouse = Warehouse(
        spark, unique_name("test"), os.path.relpath(tmp_path), [PEOPLE_TABLE]
    )
    warehouse.load("people", people(spark, (1, "a")))
    assert list(tmp_path.glob("people/*.parquet"))


def test_new_catalog_schema_recovers_committed_batches(spark, tmp_path):
    def open_warehouse() -> Warehouse:
        return Warehouse(
            spark,
            unique_name("test"),
            str(tmp_path),
            [replace(PEOPLE_TABLE, batched=True)],
        )

    warehouse = open_warehouse()
    for batch_id in (1, 2, 2, 3):
        warehouse.append_once("people", batch_id, people(spark, (batch_id, "a")))
    (tmp_path / "people" / "batch=3" / "_SUCCESS").unlink()
    assert collect_sorted_rows(open_warehouse().read("people")) == [
        (1, "a", 1),
        (2, "a", 2),
    ]


def test_copy_to_jdbc_passes_schema_mode_and_declared_column_types(spark):
    warehouse = Warehouse.fresh(spark, [PEOPLE_TABLE])
    warehouse.load("people", people(spark, (1, None)))
    with mock.patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_jdbc:
        warehouse.copy_to_jdbc("people", Database("jdbc:example:", "reports"), "append")
    writer, *jdbc_args = mock_jdbc.call_args.args
    options = {"truncate": "true", "createTableColumnTypes": "`name` varchar(3)"}
    assert jdbc_args == ["jdbc:example:", "reports.people", "append", options]
    assert [field.nullable for field in writer._df.schema] == [False, True]
    assert collect_sorted_rows(writer._df) == [(1, None)]


def test_parse_failure_leaves_existing_rows_readable(spark):
    warehouse = Warehouse.fresh(spark, [PEOPLE_TABLE])
    warehouse.load("people", people(spark, (1, "old")))
    df = create_df(spark, [(2, "new")], "id int, name string, file string, line string")
    with pytest.raises(Exception, match="unreadable"):
        error_expr = raise_error("unreadable").cast("string")
        warehouse.load_accepted("people", df.withColumn("reason", error_expr))
    assert collect_sorted_rows(warehouse.read("people")) == [(1, "old")]


def test_rebalance_splits_skewed_partition_of_duplicate_rows_across_tasks(spark):
    day = when(col("id") % 10 > 0, 0).otherwise(col("id") % 7 + 1).alias("day")
    rebalanced_df = rebalance_by_keys(
        spark.range(0, 30_000, 1, 12).select(day, lit("copy")), ["day"]
    )
    tasks_df = rebalanced_df.withColumn("task", spark_partition_id())
    row_counts = collect_sorted_rows(tasks_df.groupBy("day", "task").count())
    assert (
        sum(count for *_, count in row_counts) == 30_000
        and max(n for *_, n in row_counts) <= 10_000
    )
    assert [day for day, *_ in row_counts if day] == [1, 2, 3, 4, 5, 6, 7]


def test_scratch_deletes_previous_checkpoint_after_writing_next(spark):
    def exists_on_disk(df) -> bool:
        return os.path.exists(df.inputFiles()[0].removeprefix("file://"))

    with Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(first_df.filter("id > 0"))
        assert not exists_on_disk(first_df) and second_df.count() == 2
    assert not exists_on_disk(second_df)


def test_row_index_is_consecutive_across_uneven_partitions(spark):
    indexed_df = with_row_index(
        spark.range(0, 100, 1, 10).filter("id < 7 OR id > 41"), "number"
    )
    expected_ids = [*range(7), *range(42, 100)]
    assert dict(indexed_df.collect()) == {
        value: index for index, value in enumerate(expected_ids)
    }
