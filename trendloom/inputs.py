"""Helpers shared by the built-in queries for reading and preparing input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.news import landing, stages, star, titles
from trendloom.news.mentions import extract_mentions
from trendloom.recognition import Recogniser
from trendloom.recognition.gazetteer import gazetteer_recogniser
from trendloom.session import work_folder
from trendloom.sources.tables import read_table


def tagged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of model-tagged titles."""
    return read_table(spark, data_dir, "tagged_titles")


def read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the event log and the song catalogue."""
    return read_table(spark, data_dir, "play_log"), read_table(
        spark, data_dir, "song_catalog"
    )


def load_gazetteer_recogniser(spark: SparkSession, data_dir: str) -> Recogniser:
    """Build a recogniser from the gazetteer table in ``data_dir``."""
    return gazetteer_recogniser(read_table(spark, data_dir, "gazetteer"))


def read_title_sources(spark: SparkSession, data_dir: str) -> list[titles.TitleSource]:
    """Read the two standard title sources: news articles and social posts."""
    return [
        titles.news_source(read_table(spark, data_dir, "news_articles")),
        titles.social_source(read_table(spark, data_dir, "social_posts")),
    ]


def read_merged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and merge titles from the source tables without materialising intermediate results."""
    return titles.merge_sources(read_title_sources(spark, data_dir))


def extract_gazetteer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer entity mentions from the output of :func:`read_merged_titles`."""
    return extract_mentions(
        read_merged_titles(spark, data_dir), load_gazetteer_recogniser(spark, data_dir)
    )


def land_sources(spark: SparkSession, data_dir: str) -> str:
    """Write news and posts as CSV landing files under a new root directory and return its path."""
    root = work_folder(spark, "news")
    news_df, posts_df = (
        read_table(spark, data_dir, name) for name in ("news_articles", "social_posts")
    )
    landing.deliver_sources(news_df, posts_df, root)
    return root


def export_tagged_star(spark: SparkSession, data_dir: str) -> str:
    """Export the tagged titles as a star schema under a new root directory and return its path."""
    root = work_folder(spark, "news")
    stages.export_stage(star.tagged_mentions(tagged_titles(spark, data_dir)), root)
    return root
