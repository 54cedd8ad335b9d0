"""Count headline reposts by matching a news stream against a social stream."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, unhex

from trendloom.functions.keys import surrogate_key
from trendloom.functions.text import is_non_empty
from trendloom.functions.times import (
    DAY,
    to_epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from trendloom.operators.joins import salted_join
from trendloom.operators.sequences import count_following
from trendloom.sources.batches import get_latest_rows, latest_changes
from trendloom.streaming.job import StreamJob, get_covering_time_ranges


class HeadlineRepostCounts(StreamJob):
    """Counts the social posts that repeat each news title ``within`` a period after publication.

    Either side may arrive first. A stream-stream join would emit every matching pair for a viral
    headline, so this job stores both sides and recounts only the news rows a batch can affect.
    """

    def __init__(
        self, spark: SparkSession, root: str, within: datetime.timedelta = DAY
    ):
        super().__init__(spark, root)
        self.horizon = duration_to_micros(within)
        time_options = {"time": "micros", "day_length": duration_to_micros(DAY)}
        self.sightings = self._state(
            "sightings",
            "tag_id bigint, is_news boolean, headline binary, micros bigint",
            **time_options,
        )
        self.echoes = self._state(
            "echoes",
            "tag_id bigint, micros bigint, echoes bigint, first_echo timestamp_ntz, "
            "last_echo timestamp_ntz",
            compact=partial(latest_changes, keys=["tag_id"]),
            **time_options,
        )

    def prepare(self, news_df: DataFrame, social_df: DataFrame) -> DataFrame:
        titles_df = news_df.withColumn("is_news", lit(True)).unionByName(
            social_df.withColumn("is_news", lit(False))
        )
        return titles_df.filter(
            col("published").isNotNull() & is_non_empty(trim("title"))
        ).select(
            "tag_id",
            "is_news",
            unhex(surrogate_key(trim("title"))).alias("headline"),
            to_epoch_micros(col("published")).alias("micros"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = get_covering_time_ranges(
            batch_df, col("micros"), duration_to_micros(DAY)
        )
        self.sightings.write(batch_id, batch_df, time_ranges)

        def read_state(lookback: int, lookahead: int) -> DataFrame:
            padded_ranges = [
                (start - lookback, end + lookahead) for start, end in time_ranges
            ]
            return self.sightings.read(padded_ranges, before=batch_id + 1)

        batch_keys_df = (
            read_state(0, 0)
            .filter(col("batch") == batch_id)
            .select("headline")
            .distinct()
        )
        news_df = read_state(self.horizon, 0).filter(col("is_news"))
        posts_df = read_state(self.horizon, self.horizon).filter(~col("is_news"))
        news_df, posts_df = (
            salted_join(df, batch_keys_df, ["headline"]) for df in (news_df, posts_df)
        )
        counts_df = count_following(
            news_df, posts_df, ["headline"], "micros", self.horizon
        ).select(
            "tag_id",
            "micros",
            col("events").alias("echoes"),
            from_epoch_micros(col("first_event")).alias("first_echo"),
            from_epoch_micros(col("last_event")).alias("last_echo"),
        )
        self.echoes.write(
            batch_id,
            counts_df,
            [(start - self.horizon, end) for start, end in time_ranges],
        )

    def read(self) -> DataFrame:
        return get_latest_rows(self.echoes.read(), ["tag_id"]).drop("micros")
