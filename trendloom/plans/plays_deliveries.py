"""Incremental loading of the plays warehouse: each landing file is loaded exactly once.

A run first records the new files as a numbered batch, then appends that batch to each table in
turn. Appends are atomic and idempotent, so the next run completes an interrupted one. Progress is
tracked by file rather than by event time, so late-arriving plays need no special handling.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trendloom.operators.lineage import Scratch
from trendloom.plans.plays_warehouse import LANDING, check_keys
from trendloom.plays import dimensions, facts
from trendloom.plays.staging import parse_json_records
from trendloom.plays.tables import PLAYS_TABLES, TIME
from trendloom.session import map_concurrently
from trendloom.sources import files
from trendloom.sources.lines import read_lines
from trendloom.sources.warehouse import Field, Table, Warehouse

LOADED_FILES = Table(
    "loaded_files", (Field("staging_table"), Field("file")), key=("file",)
)
REJECTED_LINES = [
    Table(f"{name}_rejects", (Field("file"), Field("line"), Field("reason")), key=())
    for name in LANDING
]
DELIVERY_TABLES = [
    replace(table, batched=True)
    for table in (LOADED_FILES, *REJECTED_LINES, *PLAYS_TABLES)
]


def load_new_files(spark: SparkSession, root: str, schema: str) -> Warehouse:
    """Stage new JSON files from ``root/landing``, append to the star schema and validate keys.

    The tables are created in the catalog schema ``schema`` and stored in ``root/deliveries``.
    Existing rows are never rewritten, so a play is matched against the catalogue as of its load.
    Raises ``QualityError`` if artists, songs or users has a null key.
    """
    warehouse = Warehouse(spark, schema, f"{root}/deliveries", DELIVERY_TABLES)
    loaded = warehouse.read(LOADED_FILES.name)
    latest_batch = loaded.agg(F.max("batch")).first()[0] or 0
    if latest_batch and not warehouse.has_batch(TIME.name, latest_batch):
        _load_batch(warehouse, latest_batch)

    landed = [
        {"staging_table": name, "file": file}
        for name, folder in LANDING.items()
        for file in files.list_data_files(spark, f"{root}/{folder}")
    ]
    if landed:
        new_files = spark.createDataFrame(pa.Table.from_pylist(landed)).subtract(
            loaded.drop("batch")
        )
        if not new_files.isEmpty():
            warehouse.append_once(LOADED_FILES.name, latest_batch + 1, new_files)
            _load_batch(warehouse, latest_batch + 1)
    check_keys(warehouse)
    return warehouse


def _load_batch(warehouse: Warehouse, batch_id: int) -> None:
    """Append a recorded batch to every table that is missing it; ``time`` is loaded last."""
    spark = warehouse.spark

    def read_batch(name: str) -> DataFrame:
        return warehouse.read(name).filter(col("batch") == batch_id)

    def stage_table(name: str) -> None:
        batch_files = (
            read_batch(LOADED_FILES.name).filter(col("staging_table") == name).collect()
        )
        lines = read_lines(
            spark, [files.path_of(row.file) for row in batch_files], line_end="\n"
        )
        table = warehouse.table(name)
        with Scratch(spark) as scratch:
            accepted, rejects = table.sort_out(
                parse_json_records(lines, table), scratch
            )
            warehouse.append_once(f"{name}_rejects", batch_id, rejects)
            warehouse.append_once(name, batch_id, accepted)

    def append_dimension(name: str) -> None:
        new_rows = dimension_dfs[name].subtract(warehouse.read(name).drop("batch"))
        warehouse.append_once(name, batch_id, new_rows)

    map_concurrently(spark, stage_table, LANDING)
    events = read_batch("staging_events")
    song_records = read_batch("staging_songs")
    fact_rows = facts.songplays(events, warehouse.read("staging_songs"))
    warehouse.append_once("songplays", batch_id, fact_rows)
    dimension_dfs = {
        "users": dimensions.users(events),
        "songs": dimensions.songs(song_records),
        "artists": dimensions.artists(song_records),
    }
    map_concurrently(spark, append_dimension, dimension_dfs)
    warehouse.append_once(
        TIME.name, batch_id, dimensions.calendar_parts(read_batch("songplays"))
    )
