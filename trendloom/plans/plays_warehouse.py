"""End-to-end plays pipeline: load landing JSON into a validated star schema of plays."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.plans.stages import run_stages
from trendloom.plays import dimensions, facts
from trendloom.plays.staging import stage_files
from trendloom.plays.tables import ARTISTS, PLAYS_TABLES, SONGS, USERS
from trendloom.quality.keys import require_no_null_keys
from trendloom.session import map_concurrently
from trendloom.sources.warehouse import Warehouse

# Landing folder for each staging table, relative to the root.
LANDING = {"staging_events": "landing/events", "staging_songs": "landing/songs"}


def write_landing_files(events: DataFrame, catalog: DataFrame, root: str) -> None:
    """Write the events and catalogue as JSON landing files for :func:`run_plays_warehouse`."""
    tables = {"staging_events": events, "staging_songs": catalog}
    map_concurrently(
        events.sparkSession,
        lambda name: tables[name].write.json(f"{root}/{LANDING[name]}"),
        tables,
    )


def run_plays_warehouse(
    spark: SparkSession,
    root: str,
    schema: str,
    start_at: str | None = None,
    mode: str = "replace",
) -> Warehouse:
    """Run the staging, fact, dimensions and check stages on the files in ``root/landing``.

    The tables are created in the catalog schema ``schema`` and stored in ``root/warehouse``. The
    check raises ``QualityError`` if artists, songs or users has a null key. Staging tables are
    always overwritten; if ``mode`` is 'append', the fact and dimension tables keep existing rows.
    """
    warehouse = Warehouse(spark, schema, f"{root}/warehouse", PLAYS_TABLES)
    pipeline = {
        "staging": lambda: _load_staging(warehouse, root),
        "fact": lambda: _load_fact(warehouse, mode),
        "dimensions": lambda: _load_dimensions(warehouse, mode),
        "check": lambda: check_keys(warehouse),
    }
    run_stages(pipeline, start_at)
    return warehouse


def _load_staging(warehouse: Warehouse, root: str) -> None:
    def stage_table(name: str) -> int:
        return stage_files(warehouse, name, f"{root}/{LANDING[name]}")

    map_concurrently(warehouse.spark, stage_table, LANDING)


def _load_fact(warehouse: Warehouse, mode: str) -> None:
    events = warehouse.read("staging_events")
    catalog = warehouse.read("staging_songs")
    warehouse.load("songplays", facts.songplays(events, catalog), mode)


def _load_dimensions(warehouse: Warehouse, mode: str) -> None:
    catalog = warehouse.read("staging_songs")
    dimension_dfs = {
        "users": dimensions.users(warehouse.read("staging_events")),
        "songs": dimensions.songs(catalog),
        "artists": dimensions.artists(catalog),
        "time": dimensions.calendar_parts(warehouse.read("songplays")),
    }

    def load_dimension(name: str) -> None:
        # Always overwrite time: it is rebuilt from the full fact table, including earlier loads.
        warehouse.load(name, dimension_dfs[name], "replace" if name == "time" else mode)

    map_concurrently(warehouse.spark, load_dimension, dimension_dfs)


def check_keys(warehouse: Warehouse) -> None:
    """Raise ``QualityError`` if artists, songs or users has a null key."""
    require_no_null_keys(
        {
            table.name: (warehouse.read(table.name), table.key)
            for table in (ARTISTS, SONGS, USERS)
        }
    )
