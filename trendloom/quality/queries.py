"""Entry points for data quality checks that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.inputs import export_tagged_star, tagged_titles
from trendloom.news import stages, star
from trendloom.news.titles import DEFAULT_YEAR
from trendloom.plays import dimensions, facts
from trendloom.plays.tables import ARTISTS, SONGPLAYS, SONGS, USERS
from trendloom.quality.arrivals import late_arrivals
from trendloom.quality.csv_types import infer_column_types
from trendloom.quality.integrity import foreign_key_audit
from trendloom.quality.keys import key_audit, null_key_report
from trendloom.sources.tables import read_table
from trendloom.sources.warehouse import Warehouse


def quality_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys in three dimensions and their two source tables."""
    events = read_table(spark, data_dir, "play_log")
    catalog = read_table(spark, data_dir, "song_catalog")
    return null_key_report(
        {
            "artists": (dimensions.artists(catalog), ARTISTS.key),
            "songs": (dimensions.songs(catalog), SONGS.key),
            "users": (dimensions.users(events), USERS.key),
            "play_log": (events, ["userid", "sessionid"]),
            "song_catalog": (catalog, ["song_id", "artist_id"]),
        }
    )


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations in both fact tables and two dimensions."""
    events = read_table(spark, data_dir, "play_log")
    catalog = read_table(spark, data_dir, "song_catalog")
    mentions = star.tagged_mentions(tagged_titles(spark, data_dir))
    tables = {
        "songplays": (facts.songplays(events, catalog), SONGPLAYS.key),
        "users": (dimensions.users(events), USERS.key),
        "songs": (dimensions.songs(catalog), SONGS.key),
        "fact_news": (
            star.fact_rows(star.natural_keys(mentions.dropna())),
            star.FACT_NEWS.key,
        ),
    }
    return key_audit(tables).drop("null_keys")


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tagged archive's star schema and check each foreign key matches exactly one row."""
    warehouse = Warehouse.fresh(spark, star.STAR_TABLES)
    stages.load_stage(warehouse, export_tagged_star(spark, data_dir))
    return foreign_key_audit(warehouse.read_all())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles a 07:00 daily run would miss, by day and source."""
    return late_arrivals(tagged_titles(spark, data_dir), DEFAULT_YEAR)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived news and posts file."""
    lines = read_table(spark, data_dir, "csv_lines")
    is_comma_separated = lines["path"].startswith("news/") | lines["path"].startswith(
        "posts/"
    )
    return infer_column_types(lines.filter(is_comma_separated))
