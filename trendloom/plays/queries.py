"""Entry points for plays jobs that read from a directory of input tables.

Jobs that load a table use a new warehouse in the session's shared directory.
"""

import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendloom.functions.times import seconds_since_epoch
from trendloom.inputs import read_log_and_catalog
from trendloom.plays import dimensions, facts, incremental, listening, tables
from trendloom.plays.staging import stage_files
from trendloom.plays.users import CurrentUsers, level_history
from trendloom.session import work_folder
from trendloom.sources.archive import LINE_END, restore_files
from trendloom.sources.json_records import write_paths_file
from trendloom.sources.lines import CsvDialect
from trendloom.sources.tables import read_table
from trendloom.sources.warehouse import Warehouse

# JSON paths that map the app's nested events to staging_events, in column order.
APP_EVENT_PATHS = (
    "$.track.artist",
    "$.auth",
    "$.firstName",
    "$.gender",
    "$.itemInSession",
    "$.lastName",
    "$.track.seconds",
    "$.level",
    "$.location",
    "$.http[0]",
    "$.page",
    "$.registration",
    "$.sessionId",
    "$.track.title",
    "$.http[1]",
    "$.ts",
    "$.userAgent",
    "$.userId",
)

CATALOG_DIALECT = CsvDialect(delimiter="|", quote="'", header_lines=2)


def _stage_archived_json(
    spark: SparkSession,
    data_dir: str,
    prefix: str,
    table_name: str,
    paths_file: str | None = None,
) -> DataFrame:
    landing_dir = work_folder(spark, "landing")
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    restore_files(read_table(spark, data_dir, "json_lines"), prefix, landing_dir)
    stage_files(
        warehouse, table_name, landing_dir, paths_file=paths_file, line_end=LINE_END
    )
    return warehouse.read(table_name)


def _load_and_read(table_name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.fresh(df.sparkSession, tables.PLAYS_TABLES)
    warehouse.load(table_name, df)
    return warehouse.read(table_name)


def stage_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived JSON event logs, matching keys to column names."""
    return _stage_archived_json(spark, data_dir, "plays/", "staging_events")


def stage_songs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived JSON catalogue records, matching keys to column names."""
    return _stage_archived_json(spark, data_dir, "songs/", "staging_songs")


def stage_events_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the app's nested, mixed-case events using a JSON paths file."""
    paths_file = f"{work_folder(spark, 'mapping')}/app_events.json"
    write_paths_file(spark, paths_file, APP_EVENT_PATHS)
    return _stage_archived_json(spark, data_dir, "app/", "staging_events", paths_file)


def stage_songs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived catalogue files using their custom CSV dialect."""
    landing_dir = work_folder(spark, "landing")
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    archive = read_table(spark, data_dir, "csv_lines")
    restore_files(archive, "songs/", landing_dir, CATALOG_DIALECT.header_lines)
    table_name = tables.STAGING_SONGS.name
    stage_files(
        warehouse,
        table_name,
        landing_dir,
        "csv",
        dialect=CATALOG_DIALECT,
        line_end=LINE_END,
    )
    return warehouse.read(table_name)


def load_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songplays fact table: song starts keyed by time and joined to the catalogue."""
    return _load_and_read(
        "songplays", facts.songplays(*read_log_and_catalog(spark, data_dir))
    )


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users dimension from song-start events."""
    return _load_and_read(
        "users", dimensions.users(read_table(spark, data_dir, "play_log"))
    )


def load_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songs dimension from the catalogue."""
    return _load_and_read(
        "songs", dimensions.songs(read_table(spark, data_dir, "song_catalog"))
    )


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artists dimension from the catalogue."""
    return _load_and_read(
        "artists", dimensions.artists(read_table(spark, data_dir, "song_catalog"))
    )


def load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension with the calendar attributes of every loaded fact row."""
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    warehouse.load("songplays", facts.songplays(*read_log_and_catalog(spark, data_dir)))
    warehouse.load("time", dimensions.calendar_parts(warehouse.read("songplays")))
    return warehouse.read("time")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's calendar attributes as integers, including the actual day of week."""
    return dimensions.calendar_parts(
        facts.songplays(*read_log_and_catalog(spark, data_dir))
    )


def songplays_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table variant that includes anonymous plays, keyed by session and time."""
    return facts.session_songplays(*read_log_and_catalog(spark, data_dir))


def capped_table_insert(
    spark: SparkSession, data_dir: str, row_limit: int = 100
) -> DataFrame:
    """Append the earliest ``row_limit`` plays in two trial loads, retaining the rows of both."""
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    fact_df = facts.songplays(*read_log_and_catalog(spark, data_dir))
    sort_cols = [name for name in fact_df.columns if name != "playid"]
    for _ in range(2):
        warehouse.load(
            "songplays", fact_df, "append", limit=row_limit, order_by=sort_cols
        )
    return warehouse.read("songplays")


def hourly_songplays_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songplays with a backfill, three hourly runs, a retry and a catch-up; report by hour."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    hours = [datetime.datetime(2016, 1, 15, hour) for hour in (17, 18, 19, 20)]
    periods = list(pairwise([None, *hours, None]))
    warehouse = Warehouse.fresh(spark, [tables.BATCHED_SONGPLAYS])
    for run_no in (0, 1, 2, 3, 2, 4):
        incremental.append_period(warehouse, events, catalog, run_no, *periods[run_no])
    return incremental.hourly_report(warehouse)


def rematch_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, then rematch unmatched plays against late-arriving catalogue records."""
    fact_table = incremental.RepairableSongplays(spark, work_folder(spark, "songplays"))
    fact_table.load(*read_log_and_catalog(spark, data_dir))
    fact_table.rematch(1, stage_songs_json(spark, data_dir))
    return fact_table.read()


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per user from out-of-order batches: January, later, then earlier plays."""
    events = read_table(spark, data_dir, "play_log")
    ts = col("ts")
    jan_start_ms = seconds_since_epoch(datetime.datetime(2016, 1, 1)) * 1000
    feb_start_ms = seconds_since_epoch(datetime.datetime(2016, 2, 1)) * 1000
    users = CurrentUsers(spark, work_folder(spark, "users"))
    for in_batch in (
        ts.between(jan_start_ms, feb_start_ms - 1),
        ts >= feb_start_ms,
        ts < jan_start_ms,
    ):
        users.upsert(events.filter(in_batch))
    return users.read()


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level."""
    return level_history(read_table(spark, data_dir, "play_log"))


def weekly_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten catalogue songs with the most listeners in each week."""
    return listening.weekly_chart(*read_log_and_catalog(spark, data_dir))


def plays_by_hour_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listening activity of free and paid users by day of week and hour."""
    return listening.listening_hours(read_table(spark, data_dir, "play_log"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged session: duration, activity counts, and entry and exit pages."""
    return listening.sessions(read_table(spark, data_dir, "play_log"))


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why plays fail to match the catalogue, for truncated and rounded durations."""
    return listening.count_match_outcomes(*read_log_and_catalog(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new listeners."""
    return listening.weekly_retention(read_table(spark, data_dir, "play_log"))
