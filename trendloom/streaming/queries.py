"""Ready-to-run backfills that replay a full input table through a streaming job.

Each returns the job's result after the last delivery is processed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trendloom.functions.times import to_epoch_micros
from trendloom.inputs import load_gazetteer_recogniser
from trendloom.session import work_folder
from trendloom.sources.tables import read_table
from trendloom.streaming.echoes import HeadlineRepostCounts
from trendloom.streaming.entities import (
    EntityAlerts,
    EntityTable,
    PostMentions,
    TrendingWindows,
)
from trendloom.streaming.feeds import read_feed, replay_deliveries, split_by_arrival
from trendloom.streaming.job import StreamJob
from trendloom.streaming.plays import ListeningSessions, LiveSongplays

NUM_DELIVERIES = 3


def _backfill(
    job: StreamJob, data_dir: str, table: str, *feed_filters: Column
) -> DataFrame:
    """Replay ``table`` in arrival order, as a single feed or as one feed per filter."""
    spark, feed_dir = job.spark, f"{job.root}/feed"
    source_df = read_table(spark, data_dir, table)
    has_arrival_time = "received" in source_df.columns
    arrival_order = (
        to_epoch_micros(col("received"))
        if has_arrival_time
        else col("_metadata.row_index")
    )
    filters = feed_filters or [lit(True)]
    replay_deliveries(
        split_by_arrival(source_df, arrival_order, NUM_DELIVERIES),
        feed_dir,
        lambda: job.start(
            *[
                read_feed(spark, feed_dir, table).filter(predicate)
                for predicate in filters
            ]
        ),
    )
    return job.read()


def stream_post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store entity mentions from a stream of social posts."""
    job = PostMentions(
        spark,
        work_folder(spark, "post_mentions"),
        load_gazetteer_recogniser(spark, data_dir),
    )
    return _backfill(job, data_dir, "social_posts")


def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five most mentioned entities in each 24-hour window."""
    job = TrendingWindows(spark, work_folder(spark, "trending"))
    return _backfill(job, data_dir, "tagged_titles")


def stream_entity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as an entity reaches three mentions for a day."""
    return _backfill(
        EntityAlerts(spark, work_folder(spark, "alerts")), data_dir, "tagged_titles"
    )


def stream_entity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an entity dimension with first-seen and last-seen times and a running count."""
    return _backfill(
        EntityTable(spark, work_folder(spark, "entities")), data_dir, "tagged_titles"
    )


def stream_news_social_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the news and social streams to find headlines that are reposted within a day."""
    job = HeadlineRepostCounts(spark, work_folder(spark, "echoes"))
    source = col("source")
    return _backfill(
        job, data_dir, "tagged_titles", source == "news", source == "social"
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songplays fact table incrementally, deduplicating redelivered events."""
    catalog = read_table(spark, data_dir, "song_catalog")
    job = LiveSongplays(spark, work_folder(spark, "songplays"), catalog)
    return _backfill(job, data_dir, "play_log")


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's plays into listening sessions as events arrive."""
    return _backfill(
        ListeningSessions(spark, work_folder(spark, "spells")), data_dir, "play_log"
    )
