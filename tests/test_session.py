"""Tests for working directories, scoped Spark settings and concurrent actions."""

from unittest import mock

import pytest

from trendloom.session import (
    map_concurrently,
    scoped_settings,
    shared_folder,
    work_folder,
)


def mock_cluster_session(settings: dict) -> mock.Mock:
    session = mock.Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_shared_folder():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = work_folder(session, "step")
    second_path = work_folder(session, "step")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/step_")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_scoped_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_settings = {name: spark.conf.get(name) for name in overrides}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
        raise KeyError
    assert {name: spark.conf.get(name) for name in overrides} == original_settings


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
