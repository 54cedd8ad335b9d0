"""State tables for streaming jobs, partitioned by event time.

A micro-batch lists and reads only the weeks that its rows touch, and few directories per week, so
its cost does not grow with the age of the stream. State never expires, so data can arrive
arbitrarily late.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    format_string,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    unix_date,
)

from trendloom.functions.logic import any_of
from trendloom.session import scoped_settings
from trendloom.sources import files
from trendloom.sources.partitioned import parallel_file_creation, write_partitioned

DAYS_PER_PARTITION = 7
MAX_FOLDERS = 16

# Listing a few hundred small directories on the driver is faster than a job with one task each.
DRIVER_SIDE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}

TimeRanges = Sequence[tuple[int, int]]


class StatePartition(NamedTuple):
    """A partition holding one week's rows from batches ``first`` through ``last``."""

    week: int
    first: int
    last: int


@dataclass(frozen=True)
class StateTable:
    """A Parquet table partitioned as ``week=<n>/batches=<first>-<last>``.

    ``time`` names a date column, or an integer column with ``day_length`` units per day. A week
    that reaches :data:`MAX_FOLDERS` partitions is compacted: the next batch merges the newest ones
    with its own rows, applies ``compact`` if given, and writes a partition covering their batch
    range. Readers skip superseded and uncommitted partitions, so an interrupted write neither
    loses nor duplicates rows.

    Rows are shuffled by week to limit the number of files. If ``regroup`` is false, only compacting
    batches shuffle; in the others, each task writes one file for each week that it holds.
    """

    spark: SparkSession
    path: str
    schema: str
    time: str | None = None
    day_length: int = 1
    compact: Callable[[DataFrame], DataFrame] | None = None
    regroup: bool = True

    def week(self) -> Column:
        """Return the week partition expression, or a constant 0 if there is no time column."""
        if not self.time:
            return lit(0)
        event_time = unix_date(self.time) if self.day_length == 1 else col(self.time)
        width = lit(DAYS_PER_PARTITION * self.day_length)
        return call_function("div", event_time - pmod(event_time, width), width)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, f"{self.path}/_finished/{batch_id}")

    def read(
        self, spans: TimeRanges | None = None, before: int | None = None
    ) -> DataFrame:
        """Read committed batches, or those with an ID below ``before``, with their ``batch`` column.

        If ``spans`` is given, filter to rows within those inclusive ``(first, last)`` time ranges.
        """
        rows = self._scan(
            [p for week in self._weeks(spans) for p in self._folders(week, before)]
        )
        if spans is None:
            return rows
        to_bound = (
            (lambda day: date_from_unix_date(lit(day))) if self.day_length == 1 else lit
        )
        return rows.filter(
            any_of(col(self.time).between(*map(to_bound, span)) for span in spans)
        )

    def write(
        self, batch_id: int, rows: DataFrame, spans: TimeRanges | None = None
    ) -> None:
        """Write ``rows`` as a batch and compact within ``spans``. No-op if already committed."""
        if self.has(batch_id):
            return
        rows = rows.withColumn("batch", lit(batch_id).cast("bigint"))
        first_batch = lit(batch_id)
        to_compact = [
            p
            for week in self._weeks(spans)
            for p in _select_partitions_to_compact(
                self._folders(week, batch_id), batch_id
            )
        ]
        if to_compact:
            rows = rows.unionByName(self._scan(to_compact))
            rows = self.compact(rows) if self.compact else rows
            first_batches = {
                partition.week: partition.first for partition in reversed(to_compact)
            }
            first_batch_by_week = map_from_arrays(
                lit([*first_batches]), lit([*first_batches.values()])
            )
            first_batch = coalesce(
                try_element_at(first_batch_by_week, self.week().cast("int")),
                first_batch,
            )
        partition_cols = {
            "week": self.week(),
            "batches": format_string(f"%s-{batch_id}", first_batch),
        }
        rows = rows.withColumns(partition_cols)
        should_rebalance = self.regroup or bool(to_compact)
        with (
            parallel_file_creation(rows.sparkSession)
            if should_rebalance
            else nullcontext()
        ):
            output_df = rows.hint("rebalance", "week") if should_rebalance else rows
            write_partitioned(
                output_df, self.path, list(partition_cols), "overwrite", dynamic=True
            )
        files.write_text(self.spark, f"{self.path}/_finished/{batch_id}", "")

    def _weeks(self, spans: TimeRanges | None) -> list[int]:
        names = files.list_names(self.spark, self.path)
        weeks = [
            int(name.removeprefix("week="))
            for name in names
            if name.startswith("week=")
        ]
        if spans is None:
            return weeks
        width = DAYS_PER_PARTITION * self.day_length
        return [
            week
            for week in weeks
            if any(start // width <= week <= end // width for start, end in spans)
        ]

    def _folders(self, week: int, before: int | None) -> list[StatePartition]:
        """List the active partitions, which hold each of a week's rows exactly once, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/week={week}")
        batch_ranges = (
            name.removeprefix("batches=")
            for name in names
            if name.startswith("batches=")
        )
        partitions = [
            StatePartition(week, *map(int, batch_range.split("-")))
            for batch_range in batch_ranges
        ]
        active = []
        for partition in sorted(partitions, key=lambda partition: -partition.last):
            if self.has(partition.last) if before is None else partition.last < before:
                active.insert(0, partition)
                before = partition.first
        return active

    def _scan(self, partitions: list[StatePartition]) -> DataFrame:
        paths = [
            f"{self.path}/week={week}/batches={first}-{last}"
            for week, first, last in partitions
        ]
        with scoped_settings(self.spark, DRIVER_SIDE_LISTING_CONF):
            return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
                *paths
            )


def _select_partitions_to_compact(
    partitions: list[StatePartition], batch_id: int
) -> list[StatePartition]:
    """Select the newest partitions for compaction once a week reaches :data:`MAX_FOLDERS`.

    An older partition is included only if it covers no more batches than the newer ones combined,
    so large, old partitions are rewritten less and less often.
    """
    if len(partitions) < MAX_FOLDERS:
        return []
    start = len(partitions) - 1
    while (
        start
        and 2 * partitions[start].first - partitions[start - 1].first <= batch_id + 1
    ):
        start -= 1
    return partitions[start:]
