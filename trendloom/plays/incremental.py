"""Incremental songplays loads: scheduled appends and rematching of late catalogue records."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hour,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    timestamp_add,
    when,
    zeroifnull,
)

from trendloom.functions.keys import row_digest
from trendloom.functions.times import MAX_EPOCH_SECONDS, seconds_since_epoch
from trendloom.plays import facts
from trendloom.plays.tables import BATCHED_SONGPLAYS, SONGPLAYS
from trendloom.session import shuffle_partitions
from trendloom.sources.batches import BatchTable
from trendloom.sources.warehouse import Warehouse

# Duplicates of one event are split into chunks of this size to spread the write across tasks.
COPIES_PER_CHUNK = 100_000


def append_period(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    run_no: int,
    start: datetime.datetime | None,
    end: datetime.datetime | None,
) -> None:
    """Append the plays in ``[start, end)`` to ``BATCHED_SONGPLAYS``. None means unbounded.

    Runs are atomic and idempotent: retrying a committed run is a no-op. Periods may overlap,
    because only the occurrences of an event in excess of those already loaded are appended. A
    catch-up run over a loaded period therefore adds exactly the late-arriving plays.
    """
    if warehouse.has_batch(BATCHED_SONGPLAYS.name, run_no):
        return
    first_second = 0 if start is None else seconds_since_epoch(start)
    last_second = MAX_EPOCH_SECONDS if end is None else seconds_since_epoch(end) - 1
    in_period = col("ts").between(first_second * 1000, last_second * 1000 + 999)
    incoming = facts.plays(events.filter(in_period)).select(*facts.EVENT_COLUMNS)
    incoming = incoming.withColumn("event", row_digest(incoming))
    existing = warehouse.read(BATCHED_SONGPLAYS.name).filter(in_period)
    if not existing.isEmpty():
        incoming = _find_unloaded_events(incoming, existing)
    fact_df = facts.matched_plays(
        incoming.withColumn("copy", monotonically_increasing_id()), catalog
    )
    warehouse.append_once(
        BATCHED_SONGPLAYS.name, run_no, fact_df.select(*BATCHED_SONGPLAYS.columns)
    )


def _find_unloaded_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the event occurrences not yet loaded, ignoring fan-out from the catalogue join."""
    loaded_counts = existing.groupBy("event").agg(
        count_distinct("batch", "copy").alias("loaded")
    )
    first_copy = zeroifnull("loaded") + 1
    last_copy = col("count")
    chunks = (
        incoming.groupBy(*incoming.columns)
        .count()
        .join(loaded_counts, "event", "left")
        .filter(first_copy <= last_copy)
        .withColumn(
            "lot", explode(sequence(first_copy, last_copy, lit(COPIES_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(incoming.sparkSession), "event", "lot")
    )
    copy_numbers = sequence("lot", least(last_copy, col("lot") + COPIES_PER_CHUNK - 1))
    return chunks.withColumn("copy", explode(copy_numbers)).select(*incoming.columns)


def hourly_report(warehouse: Warehouse) -> DataFrame:
    """Count fact rows and distinct play ids per hour, with the latest run that added to it."""
    start = col("start_time")
    hour_start = timestamp_add(
        "HOUR", hour(start), start.cast("date").cast("timestamp_ntz")
    )
    return (
        warehouse.read(BATCHED_SONGPLAYS.name)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("playid").alias("playids"),
            F.max("batch").cast("int").alias("run_no"),
        )
    )


class RepairableSongplays:
    """A songplays fact table that can rematch plays against late-arriving catalogue records.

    The table is partitioned by ``matched_in``: 'catalog', 'late' or 'none'. Unmatched plays retain
    their song, artist and length. Each catalogue batch reads only the unmatched plays and writes
    their new state; matched rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SONGPLAYS.schema}, song string, artist string, length double, matched_in string"
        self._stored = BatchTable(spark, path, schema, partition_by=["matched_in"])

    def load(self, events: DataFrame, catalog: DataFrame) -> None:
        """Run the initial load against the current catalogue and store it as batch 0."""
        self._write(0, facts.matched_plays(events, catalog), "catalog")

    def rematch(self, batch_id: int, late_records: DataFrame) -> None:
        """Join unmatched plays to a batch of catalogue records. Skip batches already applied."""
        if self._stored.has(batch_id):
            return
        latest_batch_id = self._stored.next_batch() - 1
        if not 0 <= latest_batch_id < batch_id:
            raise ValueError(
                "Load the fact first, then apply deliveries in rising order"
            )
        unmatched = self._stored.read_batch(latest_batch_id).filter(
            col("matched_in") == "none"
        )
        rematched = facts.match_songs(
            unmatched.drop("songid", "artistid"), late_records
        )
        self._write(batch_id, rematched, "late")

    def read(self) -> DataFrame:
        """Return the current snapshot of the fact table, including ``matched_in``."""
        is_latest = col("batch") == self._stored.next_batch() - 1
        current = self._stored.read().filter((col("matched_in") != "none") | is_latest)
        return current.select(*SONGPLAYS.columns, "matched_in")

    def _write(self, batch_id: int, df: DataFrame, match_source: str) -> None:
        is_matched = col("is_matched")
        output_df = df.select(
            *SONGPLAYS.columns,
            *[when(~is_matched, col(name)).alias(name) for name in ("song", "artist")],
            when(~is_matched, col("length").cast("double")).alias("length"),
            when(is_matched, match_source).otherwise("none").alias("matched_in"),
        )
        self._stored.write(batch_id, output_df)
