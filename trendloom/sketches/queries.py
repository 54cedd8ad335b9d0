"""Ready-to-run approximate queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.inputs import tagged_titles
from trendloom.recognition.mentions import dated_mentions
from trendloom.session import work_folder
from trendloom.sketches.distinct import (
    active_listeners,
    daily_summaries,
    estimate_periods,
)
from trendloom.sketches.frequencies import comment_quantiles, heavy_hitter_entities
from trendloom.sources.tables import read_table


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate distinct entities and titles from the stored sketches."""
    summaries = daily_summaries(dated_mentions(tagged_titles(spark, data_dir)))
    path = work_folder(spark, "daily_summaries")
    summaries.write.parquet(path)
    return estimate_periods(spark.read.schema(summaries.schema).parquet(path))


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with at least 1% of a month's mentions without counting every rare entity."""
    return heavy_hitter_entities(dated_mentions(tagged_titles(spark, data_dir)))


def approx_comment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly comment count quantiles to help choose the comment threshold."""
    return comment_quantiles(read_table(spark, data_dir, "social_posts"))


def approx_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and rolling 28-day distinct listener counts."""
    return active_listeners(read_table(spark, data_dir, "play_log"))
