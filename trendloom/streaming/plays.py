"""Streaming jobs over the event log: the songplays fact table and listening sessions."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from trendloom.functions.keys import row_digest
from trendloom.functions.logic import any_of
from trendloom.functions.times import DAY, from_epoch_millis, duration_to_millis
from trendloom.operators.sequences import bucket_spans, sessionise_spans
from trendloom.plays import facts
from trendloom.plays.tables import SONGPLAYS
from trendloom.sources.batches import get_latest_rows, latest_changes
from trendloom.streaming.job import StreamJob, get_covering_time_ranges
from trendloom.streaming.state import DAYS_PER_PARTITION


def _get_event_time_ranges(events_df: DataFrame) -> list[tuple]:
    return get_covering_time_ranges(events_df, col("ts"), duration_to_millis(DAY))


class LiveSongplays(StreamJob):
    """Appends to the songplays fact table, deduplicating redelivered events however late they are.

    Each play is shuffled once for deduplication, and again if the catalogue is too large to
    broadcast. Only the key columns of the stored plays are read.
    """

    # The digest alone identifies an event. Ordering by user improves shuffle compression.
    KEY = ("userid", "event")

    def __init__(self, spark: SparkSession, root: str, catalog_df: DataFrame):
        super().__init__(spark, root)
        self.catalog = catalog_df
        schema = f"{SONGPLAYS.schema}, ts bigint, event binary"
        self.fact = self._state(
            "songplays",
            schema,
            time="ts",
            day_length=duration_to_millis(DAY),
            regroup=False,
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(facts.is_song_start() & facts.has_user_and_time())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.select(
            row_digest(batch_df).alias("event"), *facts.EVENT_COLUMNS
        )
        # Duplicates share a timestamp, so read only this batch's time ranges from the fact table.
        time_ranges = _get_event_time_ranges(batch_df)
        dedup_keys = list(self.KEY)
        existing_df = self.fact.read(time_ranges, before=batch_id)
        new_df = events_df.dropDuplicates(dedup_keys).join(
            existing_df, dedup_keys, "left_anti"
        )
        matched_df = facts.matched_plays(
            new_df, self.catalog, hot=facts.find_hot_song_keys(batch_df, self.catalog)
        )
        self.fact.write(
            batch_id, matched_df.select(*SONGPLAYS.columns, "ts", "event"), time_ranges
        )

    def read(self) -> DataFrame:
        return self.fact.read().select(*SONGPLAYS.columns)


class ListeningSessions(StreamJob):
    """Groups each user's plays into sessions with no gap longer than ``max_gap``.

    A session is keyed by its user and first play. A batch upserts the sessions it extends, and
    tombstones those that a late play merges into an earlier one. Stored sessions are split at
    weekly partition boundaries, so a batch needs no other week, and are merged on read.
    """

    KEY = ("userid", "first")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: datetime.timedelta = datetime.timedelta(minutes=30),
    ):
        super().__init__(spark, root)
        self.max_gap = duration_to_millis(max_gap)
        day_ms = duration_to_millis(DAY)
        self.plays = self._state(
            "plays", "userid bigint, ts bigint", time="ts", day_length=day_ms
        )
        self.spells = self._state(
            "spells",
            "userid bigint, first bigint, last bigint, plays bigint, retired boolean",
            time="first",
            day_length=day_ms,
            compact=partial(latest_changes, keys=self.KEY),
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return facts.plays(events_df).select("userid", "ts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = _get_event_time_ranges(batch_df)
        gap_ms = self.max_gap
        existing_df = self.plays.read(time_ranges, before=batch_id)
        self.plays.write(
            batch_id,
            batch_df.distinct().join(existing_df, batch_df.columns, "left_anti"),
            time_ranges,
        )
        new_df = self.plays.read(time_ranges, before=batch_id + 1).filter(
            col("batch") == batch_id
        )
        weekly_df = new_df.withColumn("week", self.plays.week())
        play_count = count("*").alias("plays")
        new_spans_df = bucket_spans(
            weekly_df, ["userid", "week"], "ts", gap_ms, play_count
        )
        # A session's ``last`` never decreases, so this filter cannot hide a key's latest version.
        is_within_gap = any_of(
            (col("last") >= start - gap_ms) & (col("first") <= end + gap_ms)
            for start, end in time_ranges
        )
        week_ms = DAYS_PER_PARTITION * duration_to_millis(DAY)
        start_ranges = [
            (start - start % week_ms, end + gap_ms) for start, end in time_ranges
        ]
        state_df = self._live(
            self.spells.read(start_ranges, before=batch_id).filter(is_within_gap)
        )
        self.spells.write(
            batch_id,
            self._changes(state_df, new_spans_df.drop("week", "bucket")),
            time_ranges,
        )

    def read(self) -> DataFrame:
        spans_df = sessionise_spans(
            self._live(self.spells.read()), ["userid"], self.max_gap
        )
        sessions_df = spans_df.groupBy("userid", "chain").agg(
            from_epoch_millis(F.min("first")).alias("started"),
            from_epoch_millis(F.max("last")).alias("ended"),
            F.sum("plays").alias("plays"),
        )
        return sessions_df.drop("chain")

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return (
            get_latest_rows(changes_df, self.KEY)
            .filter(~col("retired"))
            .drop("retired")
        )

    def _changes(self, state_df: DataFrame, new_spans_df: DataFrame) -> DataFrame:
        """Return upserts for sessions with new spans, and tombstones for those merged into them."""
        spans_df = state_df.withColumn("is_new", lit(False)).unionByName(
            new_spans_df.withColumn("is_new", lit(True))
        )
        spans_df = spans_df.withColumn("week", self.spells.week())
        session_window = Window.partitionBy("userid", "week", "chain")
        merged_df = sessionise_spans(spans_df, ["userid", "week"], self.max_gap).select(
            *self.KEY,
            "is_new",
            F.max("last").over(session_window).alias("last"),
            F.sum("plays").over(session_window).alias("plays"),
            (col("first") > F.min("first").over(session_window)).alias("retired"),
            bool_or("is_new").over(session_window).alias("has_changed"),
        )
        is_redundant_tombstone = col("is_new") & col("retired")
        return merged_df.filter(col("has_changed") & ~is_redundant_tombstone).drop(
            "is_new", "has_changed"
        )
