"""Stages of the titles pipeline. Their only shared state is the files under one root directory::

landing/news, landing/posts    input CSV files with a header
titles, mentions               Parquet, partitioned by year, month and day
malformed                      Parquet: lines that the last merge could not parse
landing_index                  Parquet: summary of each landing file, built by the daily runs
exports/<table>                star schema tables as CSV with a header and backtick quoting
"""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, struct, to_json

from trendloom.news.landing import (
    get_valid_titles,
    read_landing_records,
    get_malformed_lines,
)
from trendloom.news.mentions import extract_mentions, refresh_day, to_storage_schema
from trendloom.news.star import STAR_TABLES, build_star
from trendloom.news.titles import COMMENT_THRESHOLD, DATE_PARTS, DEFAULT_YEAR
from trendloom.operators.lineage import Scratch, materialise
from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import NUMERIC_LABELS
from trendloom.session import map_concurrently
from trendloom.sources import csv_files, files
from trendloom.sources.batches import BatchTable
from trendloom.sources.partitioned import DAILY_PARTITION_COLUMNS, PartitionedDataset
from trendloom.sources.warehouse import Database, Table, Warehouse

EXPORT_QUOTE = "`"

TITLES_SCHEMA = "source string, title string, year int, month int, day int"
LANDING_INDEX_SCHEMA = (
    "file string, line string, year int, month int, day int, count bigint"
)
MENTIONS_SCHEMA = (
    "title string, date date, ner struct<text: string, label: string>, run_no int, "
    "year int, month int, day int"
)


def titles_dataset(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return the merged titles dataset under ``root``."""
    return PartitionedDataset(spark, f"{root}/titles", TITLES_SCHEMA)


def mentions_dataset(
    spark: SparkSession,
    root: str,
    partition_by: Sequence[str] = DAILY_PARTITION_COLUMNS,
) -> PartitionedDataset:
    """Return the mentions dataset under ``root``."""
    return PartitionedDataset(spark, f"{root}/mentions", MENTIONS_SCHEMA, partition_by)


def merge_stage(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    comments_above: int = COMMENT_THRESHOLD,
    overwrite: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Clean and merge the landing files, and return every record with its outcome.

    The files are parsed once. Existing titles are replaced only if ``overwrite`` is set.
    """
    records_df = materialise(
        read_landing_records(spark, root, year, comments_above, line_end=line_end)
    )
    titles_dataset(spark, root).write(get_valid_titles(records_df), overwrite)
    files.require_replaceable(spark, f"{root}/malformed")
    get_malformed_lines(records_df).write.mode("overwrite").parquet(f"{root}/malformed")
    return records_df


def recognise_stage(
    spark: SparkSession,
    root: str,
    recogniser: Recogniser,
    excluded: Collection[str] = NUMERIC_LABELS,
    of_interest: Column | None = None,
    cap: int | None = None,
) -> None:
    """Extract mentions from the merged titles, overwriting all existing mentions.

    Titles are already partitioned by day, so without a cap this is a single pass with no shuffle.
    """
    titles_df = titles_dataset(spark, root).read_complete()
    mentions_df = to_storage_schema(
        extract_mentions(titles_df, recogniser, excluded, of_interest, cap)
    )
    if cap is not None:
        mentions_df = materialise(mentions_df)
    mentions_dataset(spark, root).write(
        mentions_df, overwrite=True, regroup=cap is not None
    )


def daily_stage(
    spark: SparkSession,
    root: str,
    recogniser: Recogniser,
    run_date: datetime.date,
    run_no: int,
    comments_above: int = COMMENT_THRESHOLD,
    excluded: Collection[str] = NUMERIC_LABELS,
) -> None:
    """Merge titles and extract mentions for one day, overwriting its partition in both datasets.

    Only new files and files already indexed as containing titles for this day are read, so landing
    files must be immutable. The landing index also stores the malformed lines.
    """
    titles = titles_dataset(spark, root)
    partitions = [(run_date.year, run_date.month, run_date.day)]
    index_dir = f"{root}/landing_index/{run_date.year}_above_{comments_above}"
    index = BatchTable(spark, index_dir, LANDING_INDEX_SCHEMA)
    indexed_files_df = (
        index.read()
        .groupBy("file")
        .agg(bool_or(titles.lies_in(partitions)).alias("has_day"))
    )
    skip_files = {row.file for row in indexed_files_df.collect() if not row.has_day}
    with Scratch(spark) as scratch:
        records_df = scratch.store(
            read_landing_records(spark, root, run_date.year, comments_above, skip_files)
        )
        titles.replace(
            partitions, get_valid_titles(records_df).filter(titles.lies_in(partitions))
        )
        file_stats_df = records_df.groupBy("file", "line", *DATE_PARTS).count()
        index.write(
            index.next_batch(),
            file_stats_df.join(indexed_files_df, "file", "left_anti"),
        )
    mentions = mentions_dataset(spark, root)
    refresh_day(mentions, titles.read(), recogniser, run_date, run_no, excluded)


def export_table(df: DataFrame, export_dir: str, single_file: bool = False) -> None:
    """Write a table in the warehouse's CSV dialect, overwriting any previous export."""
    csv_files.write_csv(
        df, export_dir, EXPORT_QUOTE, overwrite=True, single_file=single_file
    )


def export_stage(mentions_df: DataFrame, root: str, single_file: bool = False) -> None:
    """Build the mentions star schema and export its four tables, overwriting previous exports."""
    table_dfs = build_star(mentions_df)

    def export(name: str) -> None:
        export_table(table_dfs[name], f"{root}/exports/{name}", single_file)

    map_concurrently(mentions_df.sparkSession, export, table_dfs)


def read_export(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema, matching columns by position."""
    export_dir = f"{root}/exports/{table.name}"
    files.require_complete(spark, export_dir)
    return csv_files.read_by_position(spark, export_dir, table.schema, EXPORT_QUOTE)


def load_export(
    warehouse: Warehouse, root: str, table_name: str, mode: str = "replace"
) -> int:
    """Load one export into its table, and return the number of rows rejected for null values."""
    table = warehouse.table(table_name)
    records_df = read_export(warehouse.spark, root, table).select(
        "*",
        col("_metadata.file_path").alias("file"),
        to_json(struct(*table.columns)).alias("line"),
        lit(None).cast("string").alias("reason"),
    )
    return warehouse.load_accepted(table_name, records_df, mode)


def load_stage(
    warehouse: Warehouse, root: str, mode: str = "replace"
) -> dict[str, int]:
    """Load all four exports, and return the number of rejected rows by table."""
    table_names = [table.name for table in STAR_TABLES]
    rejected_counts = map_concurrently(
        warehouse.spark,
        lambda name: load_export(warehouse, root, name, mode),
        table_names,
    )
    return dict(zip(table_names, rejected_counts))


def publish_stage(warehouse: Warehouse, database: Database) -> None:
    """Copy the four warehouse tables to an external database over JDBC, dimensions first.

    Target rows are always overwritten, so an interrupted copy can be recovered by rerunning it.
    """
    for table in STAR_TABLES:
        warehouse.copy_to_jdbc(table.name, database)
