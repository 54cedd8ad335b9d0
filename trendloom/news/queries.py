"""Ready-to-run title processing jobs over a directory of input tables.

Jobs that write data do so under a new root in the session's shared directory.
"""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from trendloom.functions.text import contains_any
from trendloom.functions.times import timestamp_literal
from trendloom.inputs import (
    export_tagged_star,
    land_sources,
    load_gazetteer_recogniser,
    read_merged_titles,
    read_title_sources,
    tagged_titles,
)
from trendloom.news import history, incremental, landing, stages, star, titles
from trendloom.news.mentions import (
    MENTION_COLUMNS,
    diff_mention_counts,
    extract_mentions,
    read_mentions,
    retag,
    to_storage_schema,
)
from trendloom.news.post_dumps import read_post_dumps
from trendloom.operators.lineage import materialise
from trendloom.quality.keys import load_report
from trendloom.recognition.gazetteer import gazetteer_recogniser
from trendloom.recognition.mentions import count_mentions
from trendloom.session import work_folder
from trendloom.sources import csv_files
from trendloom.sources.archive import LINE_END, archived_path, restore_files
from trendloom.sources.partitioned import MONTHLY_PARTITION_COLUMNS
from trendloom.sources.tables import read_table
from trendloom.sources.warehouse import Warehouse

# Keywords that identify titles about politics, deals or the courts.
KEYWORDS = ("ballot", "campaign", "treaty", "summit", "merger", "verdict")


def clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's complete headline records, with date parts cast to integers."""
    return titles.clean_source(
        titles.news_source(read_table(spark, data_dir, "news_articles"))
    )


def clean_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's complete posts above the comment threshold, with UTC date parts."""
    return titles.clean_source(
        titles.social_source(read_table(spark, data_dir, "social_posts"))
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged titles to CSV and read them back with schema inference."""
    csv_dir = work_folder(spark, "extract")
    csv_files.write_delivery(read_merged_titles(spark, data_dir), csv_dir)
    return csv_files.read_inferred(spark, csv_dir)


def merge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge one year of headlines and posts above the comment threshold from CSV."""
    root = land_sources(spark, data_dir)
    stages.merge_stage(spark, root)
    return stages.titles_dataset(spark, root).read().select(*titles.DATE_PARTS, "title")


def ingest_landed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived, dirty CSV files into the titles dataset; return each line's outcome."""
    root = work_folder(spark, "news")
    archive_df = read_table(spark, data_dir, "csv_lines")
    for prefix, landing_dir in (("news/", landing.NEWS), ("posts/", landing.POSTS)):
        restore_files(archive_df, prefix, f"{root}/{landing_dir}", header_lines=1)
    records_df = stages.merge_stage(spark, root, line_end=LINE_END)
    path = archived_path(col("file")).alias("path")
    return records_df.select(path, "outcome", *landing.TITLE_COLUMNS, "line")


def merge_further_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge articles, which have a different schema, with the news and posts."""
    article_source = titles.article_source(
        read_table(spark, data_dir, "article_bodies")
    )
    dataset = stages.titles_dataset(spark, work_folder(spark, "news"))
    dataset.write(
        titles.merge_sources([*read_title_sources(spark, data_dir), article_source])
    )
    return dataset.read().select("source", *titles.DATE_PARTS, "title")


def title_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, per source."""
    return titles.audit_sources(read_title_sources(spark, data_dir))


def title_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged titles per calendar date, in date order."""
    return titles.counts_by_date(read_merged_titles(spark, data_dir))


def title_counts_by_month_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged titles by month and by day of month."""
    return titles.counts_by_month_and_day(read_merged_titles(spark, data_dir))


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity recognition on the stored titles and write one row per mention."""
    root = work_folder(spark, "news")
    stages.titles_dataset(spark, root).write(read_merged_titles(spark, data_dir))
    stages.recognise_stage(spark, root, load_gazetteer_recogniser(spark, data_dir))
    return read_mentions(stages.mentions_dataset(spark, root)).select(*MENTION_COLUMNS)


def capped_entity_mentions(
    spark: SparkSession, data_dir: str, cap: int = 2_000
) -> DataFrame:
    """Extract mentions from the first ``cap`` titles of the year to limit recognition cost."""
    mentions_df = extract_mentions(
        read_merged_titles(spark, data_dir),
        load_gazetteer_recogniser(spark, data_dir),
        cap=cap,
    )
    return mentions_df.select(*MENTION_COLUMNS)


def prefilter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions only from titles matching ``KEYWORDS`` to reduce recognition cost."""
    mentions_df = extract_mentions(
        read_merged_titles(spark, data_dir),
        load_gazetteer_recogniser(spark, data_dir),
        of_interest=contains_any(col("title"), KEYWORDS),
    )
    return mentions_df.select(*MENTION_COLUMNS)


def retag_after_gazetteer_update(
    spark: SparkSession,
    data_dir: str,
    updated_from: datetime.date = datetime.date(2016, 7, 1),
) -> DataFrame:
    """Retag mentions with gazetteer entries added since ``updated_from``; report count changes."""
    titles_df = read_merged_titles(spark, data_dir)
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    old_gazetteer_df = gazetteer_df.filter(
        col("added_on").isNull() | (col("added_on") < updated_from)
    )
    dataset = stages.mentions_dataset(
        spark, work_folder(spark, "news"), MONTHLY_PARTITION_COLUMNS
    )
    before_df = materialise(
        extract_mentions(titles_df, gazetteer_recogniser(old_gazetteer_df))
    )
    dataset.write(to_storage_schema(before_df))
    retag(dataset, titles_df, old_gazetteer_df, gazetteer_df, run_no=1)
    return diff_mention_counts(
        count_mentions(before_df), count_mentions(read_mentions(dataset))
    )


def _tagged_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.tagged_mentions(tagged_titles(spark, data_dir))


def dim_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tagged archive's title dimension: one ID per cleaned title with a mention."""
    return star.build_star(_tagged_mentions(spark, data_dir))["dim_title"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tagged archive's date dimension: one ID per date with a mention."""
    return star.build_star(_tagged_mentions(spark, data_dir))["dim_date"]


def dim_ner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tagged archive's entity dimension: one ID per entity, with its cleaned text."""
    return star.build_star(_tagged_mentions(spark, data_dir))["dim_ner"]


def fact_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tagged archive's fact table: the three foreign keys of each mention."""
    return star.build_star(_tagged_mentions(spark, data_dir))["fact_news"]


def build_news_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tagged archive's star schema, read it back and join facts to dimensions."""
    root = export_tagged_star(spark, data_dir)
    table_dfs = {
        table.name: stages.read_export(spark, root, table) for table in star.STAR_TABLES
    }
    joined_df = star.join_star(table_dfs, "dim_date", "dim_ner", "dim_title")
    return joined_df.select(*star.FACT_KEYS, "title", "date", "text", "label")


def load_news_warehouse(
    spark: SparkSession,
    data_dir: str,
    modes: tuple[str, ...] = ("replace", "append", "replace"),
) -> DataFrame:
    """Load the exported star schema in each of ``modes``, reporting on the tables after each."""
    root = export_tagged_star(spark, data_dir)
    warehouse = Warehouse.fresh(spark, star.STAR_TABLES)
    report_dfs = []
    for load_no, mode in enumerate(modes, start=1):
        report_df = load_report(
            warehouse, stages.load_stage(warehouse, root, mode)
        ).drop("null_keys")
        report_dfs.append(
            materialise(report_df.select(lit(load_no).alias("load_no"), "*"))
        )
    return reduce(DataFrame.unionByName, report_dfs)


def archive_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, archive at two cutoffs (the second twice) and report counts per run."""
    warehouse = Warehouse.fresh(spark, history.ARCHIVED_STAR_TABLES)
    stages.load_stage(warehouse, export_tagged_star(spark, data_dir))
    mention_aggs = {
        "fact_news": count("*"),
        "fact_monthly": zeroifnull(F.sum("mentions")),
    }

    def build_report(run_no: int) -> DataFrame:
        count_dfs = [
            df.agg(
                lit(run_no).alias("run_no"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                mention_aggs.get(name, lit(None).cast("bigint")).alias("mentions"),
            )
            for name, df in warehouse.read_all().items()
        ]
        return materialise(reduce(DataFrame.unionByName, count_dfs))

    report_dfs = [build_report(0)]
    for run_no, (month, day) in enumerate([(3, 15), (7, 1), (7, 1)], start=1):
        history.archive_history(warehouse, datetime.date(2016, month, day))
        report_dfs.append(build_report(run_no))
    return reduce(DataFrame.unionByName, report_dfs)


def incremental_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of titles into a star schema, retrying one, and list its entities."""
    tagged_df = tagged_titles(spark, data_dir)
    batch_id_col = (
        when(col("received") < timestamp_literal(datetime.date(2016, 7, 1)), 1)
        .when(col("received") < timestamp_literal(datetime.date(2016, 12, 1)), 2)
        .otherwise(3)
    )
    warehouse = Warehouse.fresh(spark, incremental.INCREMENTAL_STAR_TABLES)
    for batch_id in (1, 2, 2, 3):
        mentions_df = star.tagged_mentions(tagged_df.filter(batch_id_col == batch_id))
        incremental.merge_batch(warehouse, batch_id, mentions_df)
    return incremental.entity_report(warehouse)


def scan_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived post dumps and read them, flagging corrupt lines."""
    posts_dir = work_folder(spark, "posts")
    restore_files(
        read_table(spark, data_dir, "csv_lines"), "posts/", posts_dir, header_lines=1
    )
    return read_post_dumps(spark, posts_dir, line_end=LINE_END).drop(
        "file", "line", "is_malformed"
    )


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts in the warehouse's CSV dialect and read them back unchanged."""
    posts_df = read_table(spark, data_dir, "social_posts")
    export_dir = work_folder(spark, "export")
    stages.export_table(posts_df, export_dir)
    return csv_files.read_by_position(
        spark, export_dir, posts_df.schema, stages.EXPORT_QUOTE
    )
