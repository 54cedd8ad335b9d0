"""Streaming jobs over titles: mentions, trending windows, alerts and the entity table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.keys import surrogate_key
from trendloom.news.mentions import extract_mentions
from trendloom.news.titles import DEFAULT_YEAR, clean_source, social_source
from trendloom.operators.ranking import top_per_group
from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import (
    ENTITY,
    count_mentions,
    dated_mentions,
    explode_mentions,
)
from trendloom.session import scoped_settings
from trendloom.sources.batches import BatchTable, get_latest_rows, latest_changes
from trendloom.sources.partitioned import (
    DAILY_PARTITION_COLUMNS,
    parallel_file_creation,
    rebalance_by_keys,
)
from trendloom.streaming.job import StreamJob, get_covering_time_ranges

# Keep Spark-managed state on disk, and checkpoint only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_day_ranges(df: DataFrame, date_col: str) -> list[tuple[int, int]]:
    return get_covering_time_ranges(df, unix_date(date_col), day_length=1)


class PostMentions(StreamJob):
    """Appends mentions from one year's highly commented posts to a dataset partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recogniser: Recogniser,
        year: int = DEFAULT_YEAR,
    ):
        super().__init__(spark, root)
        self.recogniser = recogniser
        self.year = year
        schema = "title string, text string, label string, date date"
        self.mentions = BatchTable(
            spark, f"{root}/mentions", schema, partition_by=["date"]
        )

    def prepare(self, posts_df: DataFrame) -> DataFrame:
        return clean_source(social_source(posts_df), self.year)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions_df = extract_mentions(
            rebalance_by_keys(batch_df, DAILY_PARTITION_COLUMNS), self.recogniser
        )
        with parallel_file_creation(batch_df.sparkSession):
            self.mentions.write(batch_id, mentions_df.select("title", "date", *ENTITY))

    def read(self) -> DataFrame:
        return self.mentions.read().select("title", "date", *ENTITY)


class TrendingWindows(StreamJob):
    """Counts mentions per entity and sliding window. Late rows update their event-time windows."""

    KEY = ("window_start", "window_end", "start_date", *ENTITY)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, root)
        self.length = length
        self.slide = slide
        self.counts = self._state(
            "window_counts",
            "window_start timestamp_ntz, window_end timestamp_ntz, start_date date, "
            "text string, label string, mentions bigint",
            time="start_date",
            compact=partial(latest_changes, keys=self.KEY),
        )

    def prepare(self, tagged_df: DataFrame) -> DataFrame:
        window = F.window("published", self.length, self.slide)
        windowed_df = dated_mentions(tagged_df).withColumn("window", window)
        return windowed_df.select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            col("window.start").cast("date").alias("start_date"),
            *ENTITY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day_ranges = _get_day_ranges(batch_df, "start_date")
        state_df = self.counts.read(day_ranges, before=batch_id)
        # Counts only increase, so the maximum stored for a key is its current value.
        updates_df = (
            state_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*self.KEY)
            .agg(
                count_if(col("mentions").isNull()).alias("added"),
                coalesce(F.max("mentions"), lit(0)).alias("before"),
            )
            .filter(col("added") > 0)
            .select(*self.KEY, (col("before") + col("added")).alias("mentions"))
        )
        self.counts.write(batch_id, updates_df, day_ranges)

    def read(self, top_n: int = 5) -> DataFrame:
        """Return the ``top_n`` most mentioned entities in each window."""
        counts_df = (
            self.counts.read()
            .groupBy(*self.KEY)
            .agg(F.max("mentions").alias("mentions"))
        )
        top_df = top_per_group(
            counts_df, ["window_start"], [desc("mentions"), *ENTITY], top_n
        )
        return top_df.select("window_start", "rank", "window_end", *ENTITY, "mentions")


class EntityAlerts(StreamJob):
    """Emits one alert when an entity's mention count for a publication date reaches ``threshold``.

    Titles must arrive in ``received`` order. Only mentions up to the threshold are stored, each
    with a sequence number; the one that reaches the threshold is the alert. A hot entity therefore
    needs no more shuffle or state than any other.
    """

    KEY = (*ENTITY, "date")

    def __init__(self, spark: SparkSession, root: str, threshold: int = 3):
        super().__init__(spark, root)
        self.threshold = threshold
        self.counted = self._state(
            "counted_mentions",
            "text string, label string, date date, tag_id bigint, received timestamp_ntz, "
            "mention_no bigint",
            time="date",
        )

    def prepare(self, tagged_df: DataFrame) -> DataFrame:
        return dated_mentions(tagged_df).select(*self.KEY, "tag_id", "received")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day_ranges = _get_day_ranges(batch_df, "date")
        state_df = self.counted.read(day_ranges, before=batch_id)
        numbered_df = (
            top_per_group(batch_df, self.KEY, ["received", "tag_id"], self.threshold)
            .join(count_mentions(state_df, "date"), list(self.KEY), "left")
            .withColumn("mention_no", coalesce("mentions", lit(0)) + col("rank"))
            .filter(col("mention_no") <= self.threshold)
        )
        self.counted.write(batch_id, numbered_df.drop("rank", "mentions"), day_ranges)

    def read(self) -> DataFrame:
        alerts_df = self.counted.read().filter(col("mention_no") == self.threshold)
        return alerts_df.select(
            *self.KEY, "tag_id", col("received").alias("alerted_at")
        )


class EntityTable(StreamJob):
    """Maintains one row per entity with first-seen and last-seen times and a running count.

    The state is the output table itself, so it is kept in Spark's state store. Each batch upserts
    the rows that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.entities = self._state(
            "entities",
            "text string, label string, id string, first_seen timestamp_ntz, "
            "last_seen timestamp_ntz, mentions bigint",
            compact=partial(latest_changes, keys=ENTITY),
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with scoped_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            return super().start(*streams, every=every)

    def prepare(self, tagged_df: DataFrame) -> DataFrame:
        return (
            explode_mentions(tagged_df)
            .groupBy(*ENTITY)
            .agg(
                surrogate_key(*map(col, ENTITY)).alias("id"),
                F.min("published").alias("first_seen"),
                F.max("published").alias("last_seen"),
                count("*").alias("mentions"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.entities.has(batch_id):
            # Spark commits its state only when the batch is evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.entities.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return get_latest_rows(self.entities.read(), ENTITY)
