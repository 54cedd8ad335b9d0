"""Date-partitioned Parquet datasets."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    try_element_at,
    zeroifnull,
)

from trendloom.functions.logic import all_of
from trendloom.session import scoped_settings, shuffle_partitions
from trendloom.sources import files

DAILY_PARTITION_COLUMNS = ("year", "month", "day")
MONTHLY_PARTITION_COLUMNS = ("year", "month")

# Duplicate rows compress so well that, without a cap, a tiny file could take hours to process.
MAX_ROWS_PER_FILE = 1_000_000

# Splitting a skewed key into tasks smaller than this is not worth the overhead.
MIN_ROWS_PER_TASK = 1_000


def parallel_file_creation(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE partition coalescing so that a write of many small files uses all cores."""
    return scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def rebalance_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them across several tasks.

    Skew is measured by row count rather than size, because duplicates compress to almost nothing.
    Counting takes an extra pass over the keys, so materialise ``rows`` first if they are expensive
    to compute.
    """
    num_tasks = shuffle_partitions(rows.sparkSession)
    key_hash = F.hash(*keys)
    counts_df = rows.select(key_hash.alias("group")).rollup("group").count()
    # The rollup total sorts first. At most num_tasks keys can exceed the per-task average.
    top_counts = dict(counts_df.orderBy(desc("count"), "group").take(num_tasks + 1))
    target_rows = max(top_counts.pop(None, 0) // num_tasks, MIN_ROWS_PER_TASK)
    hot_keys = {
        key: count // target_rows + 1
        for key, count in top_counts.items()
        if count > target_rows
    }
    if not hot_keys:
        return rows.hint("rebalance", *keys)
    num_salts = try_element_at(
        map_from_arrays(lit([*hot_keys]), lit([*hot_keys.values()])), key_hash
    )
    # The partition ID spreads out exact duplicates and is stable across task retries.
    salt = pmod(F.hash(*rows.columns).cast("bigint") + spark_partition_id(), num_salts)
    return rows.repartitionById(
        num_tasks, pmod(key_hash + zeroifnull(salt), lit(num_tasks)).cast("int")
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    dynamic: bool = False,
    regroup_by: Sequence[str] = (),
) -> None:
    """Write partitioned Parquet. A ``dynamic`` overwrite replaces only the partitions in ``rows``.

    Rebalancing on ``regroup_by`` gives well-sized files: one for a small key, and many written in
    parallel for a hot key. Omit it to avoid the shuffle if each task already holds only a few
    output partitions.
    """
    with parallel_file_creation(rows.sparkSession) if regroup_by else nullcontext():
        (
            (rebalance_by_keys(rows, regroup_by) if regroup_by else rows)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
            .options(
                maxRecordsPerFile=MAX_ROWS_PER_FILE, **files.SUCCESS_MARKER_OPTIONS
            )
            .partitionBy(*partition_by)
            .parquet(path)
        )


def _finest_date_parts(rows: DataFrame) -> list[str]:
    """Return the date part columns present in ``rows``, for use as rebalance keys.

    Days distribute a write more evenly than months, even when the output is partitioned by month.
    """
    return [column for column in DAILY_PARTITION_COLUMNS if column in rows.columns]


@dataclass(frozen=True)
class PartitionedDataset:
    """A dataset partitioned by integer date parts; filtering on them prunes partitions."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = DAILY_PARTITION_COLUMNS

    def read(self) -> DataFrame:
        """Read all rows, with the partition columns last."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_complete(self) -> DataFrame:
        """Like :meth:`read`, but raise if the dataset's :meth:`write` did not complete."""
        files.require_complete(self.spark, self.path)
        return self.read()

    def lies_in(self, partitions: Iterable[tuple[int, ...]]) -> Column:
        """Build a filter that matches ``partitions``, each given as a tuple of partition values."""
        partitions = list(partitions)
        partition_keys = ["/".join(map(str, partition)) for partition in partitions]
        # The per-column predicates are redundant, but only they can be pushed down to the scan.
        column_values = zip(self.partition_by, zip(*partitions))
        pushdown_filter = all_of(
            col(name).isin(*set(values)) for name, values in column_values
        )
        return pushdown_filter & concat_ws("/", *self.partition_by).isin(partition_keys)

    def write(
        self, rows: DataFrame, overwrite: bool = False, regroup: bool = True
    ) -> None:
        """Write the dataset, raising if it already exists unless ``overwrite`` is set.

        Pass ``regroup=False`` to skip rebalancing rows read directly from another such dataset.
        """
        if overwrite:
            files.require_replaceable(self.spark, self.path)
        mode = "overwrite" if overwrite else "errorifexists"
        date_columns = _finest_date_parts(rows) if regroup else ()
        write_partitioned(
            rows, self.path, self.partition_by, mode, regroup_by=date_columns
        )

    def replace(self, partitions: Iterable[tuple[int, ...]], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving all other partitions untouched.

        New files are committed only after all of them are written. A listed partition that
        receives no rows is truncated.
        """
        if not files.exists(self.spark, self.path):
            self.write(rows)
            return
        folders = [self._folder(partition) for partition in partitions]
        old_files = {
            folder: set(files.list_names(self.spark, folder)) for folder in folders
        }
        date_columns = _finest_date_parts(rows)
        write_partitioned(
            rows,
            self.path,
            self.partition_by,
            "overwrite",
            dynamic=True,
            regroup_by=date_columns,
        )
        for folder, file_names in old_files.items():
            if file_names and file_names == set(files.list_names(self.spark, folder)):
                rows.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
                    folder
                )

    def _folder(self, partition: tuple[int, ...]) -> str:
        partition_spec = zip(self.partition_by, partition, strict=True)
        return "/".join(
            [self.path, *[f"{name}={value:d}" for name, value in partition_spec]]
        )
