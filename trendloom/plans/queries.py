"""Entry points that run the warehouse pipelines on a folder of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, when

from trendloom.inputs import (
    land_sources,
    load_gazetteer_recogniser,
    read_log_and_catalog,
)
from trendloom.news.star import daily_entity_report
from trendloom.operators.lineage import materialise
from trendloom.plans import plays_warehouse
from trendloom.plans.news_warehouse import run_news_warehouse
from trendloom.plans.plays_deliveries import LOADED_FILES, load_new_files
from trendloom.plays.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from trendloom.quality.keys import key_audit, load_report
from trendloom.session import unique_name, work_folder
from trendloom.sources.archive import archived_path, restore_files
from trendloom.sources.tables import read_table


def news_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news pipeline from CSV and report daily entities from the loaded star schema."""
    root = land_sources(spark, data_dir)
    warehouse = run_news_warehouse(
        spark, root, unique_name("news"), load_gazetteer_recogniser(spark, data_dir)
    )
    return daily_entity_report(warehouse.read_all())


def plays_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plays pipeline from JSON and report row and key counts for its seven tables."""
    root = work_folder(spark, "plays")
    plays_warehouse.write_landing_files(*read_log_and_catalog(spark, data_dir), root)
    warehouse = plays_warehouse.run_plays_warehouse(spark, root, unique_name("plays"))
    reject_counts = {
        name: warehouse.rejects(name).count() for name in plays_warehouse.LANDING
    }
    return load_report(warehouse, reject_counts)


def plays_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived events in four runs, with January arriving late, and report each delta."""
    root = work_folder(spark, "plays")
    schema = unique_name("plays")
    events_dir, songs_dir = (
        f"{root}/{folder}" for folder in plays_warehouse.LANDING.values()
    )
    read_table(spark, data_dir, "song_catalog").write.json(songs_dir)
    archive = read_table(spark, data_dir, "json_lines")
    path = col("path")
    arrival_run = (
        when(path < "plays/2016/01", 1).when(path >= "plays/2016/02", 2).otherwise(3)
    )

    snapshots = []
    for run_no in (1, 2, 3, 4):
        restore_files(
            archive.filter(arrival_run == run_no), "plays/", f"{events_dir}/{run_no}"
        )
        warehouse = load_new_files(spark, root, schema)
        loaded = warehouse.read(LOADED_FILES.name).filter(
            "staging_table = 'staging_events'"
        )
        file_count = loaded.select(archived_path(col("file"))).distinct().count()
        tables = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
        audit = key_audit(
            {table.name: (warehouse.read(table.name), table.key) for table in tables}
        )
        run_cols = {"run_no": lit(run_no), "files": lit(file_count).cast("bigint")}
        snapshots.append(materialise(audit.withColumns(run_cols)))

    window = Window.partitionBy("table_name").orderBy("run_no")
    new_rows, new_files = (
        col(c) - lag(c, 1, 0).over(window) for c in ("row_count", "files")
    )
    return reduce(DataFrame.unionByName, snapshots).select(
        "run_no",
        "table_name",
        new_rows.alias("added"),
        "row_count",
        "distinct_keys",
        new_files.alias("new_files"),
    )
