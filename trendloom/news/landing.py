"""Ingest news and post CSV files from the landing zone, tracking the outcome of every record.

By default, each line is one record. This lets many tasks read a single large file in parallel, and
an unclosed quote corrupts only its own line. Files with reliable quoting and line breaks in their
titles opt in to multiline parsing by being placed in a directory named ``multi_line=true``.
"""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trendloom.news.post_dumps import read_post_dumps
from trendloom.news.titles import (
    DATE_PARTS,
    TitleSource,
    flag_valid_rows,
    news_source,
    social_source,
)
from trendloom.session import map_concurrently
from trendloom.sources import csv_files
from trendloom.sources.lines import read_named_fields
from trendloom.sources.tables import SCHEMAS

NEWS, POSTS = "landing/news", "landing/posts"

TITLE_COLUMNS = (*DATE_PARTS, "title")
KEPT = "kept"
DROPPED = "dropped"
MALFORMED = "malformed"


def deliver_sources(news_df: DataFrame, posts_df: DataFrame, root: str) -> None:
    """Write news and posts to the landing zone as CSV for :func:`read_landing_records`."""
    outputs = [(news_df, f"{root}/{NEWS}"), (posts_df, f"{root}/{POSTS}")]
    map_concurrently(
        news_df.sparkSession, lambda args: csv_files.write_delivery(*args), outputs
    )


def read_landing_records(
    spark: SparkSession,
    root: str,
    year: int,
    comments_above: int,
    skip_files: Container[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read landing records with their ``source``, ``file`` and ``outcome``.

    News columns are matched by name and post columns by position. Valid records include their date
    parts and ``title``; malformed ones include the raw ``line``. ``skip_files`` are not read.
    """
    single_line_paths, multiline_paths = csv_files.list_delivery_files(
        spark, f"{root}/{NEWS}", skip_files
    )
    news_df = read_named_fields(
        spark, single_line_paths, TITLE_COLUMNS, line_end=line_end
    )
    if multiline_paths:
        multiline_df = csv_files.read_by_name(spark, multiline_paths, TITLE_COLUMNS)
        news_df = news_df.unionByName(multiline_df, allowMissingColumns=True)

    single_line_paths, multiline_paths = csv_files.list_delivery_files(
        spark, f"{root}/{POSTS}", skip_files
    )
    posts_df = read_post_dumps(spark, single_line_paths, line_end=line_end)
    if multiline_paths:
        multiline_df = csv_files.read_by_position(
            spark, multiline_paths, SCHEMAS["social_posts"]
        )
        multiline_df = multiline_df.withColumn("file", col("_metadata.file_path"))
        posts_df = posts_df.unionByName(multiline_df, allowMissingColumns=True)

    return _classify_records(news_source(news_df), year).unionByName(
        _classify_records(social_source(posts_df, comments_above), year)
    )


def get_valid_titles(records_df: DataFrame) -> DataFrame:
    """Return the valid titles from the output of :func:`read_landing_records`."""
    return records_df.filter(col("outcome") == KEPT).select("source", *TITLE_COLUMNS)


def get_malformed_lines(records_df: DataFrame) -> DataFrame:
    """Return ``(file, line)`` for records that :func:`read_landing_records` could not parse."""
    return records_df.filter(col("outcome") == MALFORMED).select("file", "line")


def _classify_records(source: TitleSource, year: int) -> DataFrame:
    is_malformed = col("is_malformed").eqNullSafe(True)
    is_valid = col("is_kept") & ~is_malformed
    return flag_valid_rows(source, year).select(
        lit(source.name).alias("source"),
        "file",
        when(is_malformed, MALFORMED)
        .when(is_valid, KEPT)
        .otherwise(DROPPED)
        .alias("outcome"),
        *[when(is_valid, col(name)).alias(name) for name in TITLE_COLUMNS],
        when(is_malformed, col("line")).alias("line"),
    )
