"""Input tables and their schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

ARCHIVED_LINES_SCHEMA = "path string, line_no bigint, line string"

SCHEMAS = {
    "news_articles": "year string, month string, day string, title string",
    "social_posts": "row_label string, num_comments int, title string, created_utc bigint",
    "article_bodies": "article_id bigint, issued string, headline string, body string",
    "tagged_titles": (
        "tag_id bigint, source string, published timestamp_ntz, received timestamp_ntz, "
        "title string, ner array<struct<text: string, label: string>>"
    ),
    "gazetteer": "phrase string, label string, added_on date",
    "documents": "doc_id bigint, text string",
    "play_log": (
        "artist string, auth string, firstname string, gender string, iteminsession int, "
        "lastname string, length double, level string, location string, method string, "
        "page string, registration double, sessionid bigint, song string, status int, "
        "ts bigint, useragent string, userid bigint"
    ),
    "song_catalog": (
        "num_songs int, artist_id string, artist_name string, artist_latitude double, "
        "artist_longitude double, artist_location string, song_id string, title string, "
        "duration double, year int"
    ),
    "json_lines": ARCHIVED_LINES_SCHEMA,
    "csv_lines": ARCHIVED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to avoid an inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
