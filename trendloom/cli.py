"""The command line: one sub-command for each job that a scheduler would start."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trendloom.catalogue import discover_queries
from trendloom.learning.tagger import MAX_LABELS, load_tagger, train_tagger
from trendloom.news import stages
from trendloom.news.history import ARCHIVED_STAR_TABLES, archive_history
from trendloom.news.titles import COMMENT_THRESHOLD, DEFAULT_YEAR
from trendloom.plans.news_warehouse import run_news_warehouse
from trendloom.plans.plays_deliveries import load_new_files
from trendloom.plans.plays_warehouse import run_plays_warehouse
from trendloom.plays.incremental import append_period
from trendloom.plays.staging import stage_files
from trendloom.plays.tables import BATCHED_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from trendloom.recognition import Recogniser
from trendloom.recognition.gazetteer import gazetteer_recogniser
from trendloom.recognition.mentions import NUMERIC_LABELS
from trendloom.recognition.models import (
    model_recogniser,
    with_text_deduplication,
    spacy_model,
)
from trendloom.sources.files import read_text
from trendloom.sources.lines import CsvDialect
from trendloom.sources.warehouse import Database, Warehouse

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]


def _build_recogniser(spark: SparkSession, args: argparse.Namespace) -> Recogniser:
    if args.gazetteer:
        return gazetteer_recogniser(spark.read.parquet(args.gazetteer))
    if args.tagger:
        return load_tagger(spark, args.tagger)
    return with_text_deduplication(model_recogniser(spacy_model(args.spacy_model)))


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    properties = (
        json.loads(read_text(spark, args.jdbc_properties))
        if args.jdbc_properties
        else {}
    )
    return Database(args.jdbc_url, args.jdbc_schema or args.schema, properties)


def _build_scheduled_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    tables = (STAGING_EVENTS, STAGING_SONGS, BATCHED_SONGPLAYS)
    return Warehouse(spark, args.schema, f"{args.root}/scheduled", tables)


def news(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the CSV files in ROOT/landing/news and ROOT/landing/posts into a loaded star."""
    run_news_warehouse(
        spark,
        args.root,
        args.schema,
        _build_recogniser(spark, args),
        args.year,
        args.comments_above,
        args.start_at,
        args.excluded,
        args.single_file,
        args.mode,
        _build_database(spark, args),
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the facts of the star in ROOT/warehouse before a date into monthly counts."""
    warehouse = Warehouse(
        spark, args.schema, f"{args.root}/warehouse", ARCHIVED_STAR_TABLES
    )
    archive_history(warehouse, args.cutoff)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Redo one day of ROOT/titles and ROOT/mentions from the landed files, late rows included."""
    recogniser = _build_recogniser(spark, args)
    stages.daily_stage(
        spark,
        args.root,
        recogniser,
        args.date,
        args.run_no,
        args.comments_above,
        args.excluded,
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a tagger on a Parquet table of titles with their ner lists, and save it."""
    train_tagger(spark.read.parquet(args.tagged), args.model, args.max_labels)


def plays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the JSON files in ROOT/landing/events and ROOT/landing/songs into a checked star."""
    run_plays_warehouse(spark, args.root, args.schema, args.start_at, args.mode)


def deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the plays star by the JSON files in ROOT/landing that no earlier run has loaded."""
    load_new_files(spark, args.root, args.schema)


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a staging table's rows by the JSON or CSV files under a folder."""
    dialect = CsvDialect(args.delimiter, args.quote, args.header_lines)
    warehouse = _build_scheduled_warehouse(spark, args)
    rejected = stage_files(
        warehouse, args.table, args.folder, args.type, args.paths_file, dialect
    )
    logger.info("Staged %s and set %d lines aside", args.table, rejected)


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one period of the staged plays to a fact table that is filled run by run."""
    warehouse = _build_scheduled_warehouse(spark, args)
    events = warehouse.read(STAGING_EVENTS.name)
    catalog = warehouse.read(STAGING_SONGS.name)
    append_period(warehouse, events, catalog, args.run_no, args.start, args.end)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of input tables, and show or save its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The arguments of all sub-commands."""
    parser = argparse.ArgumentParser(prog="trendloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Job, *positional: str, recognises: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name in positional:
            options.add_argument(name)
        if recognises:
            choice = options.add_mutually_exclusive_group(required=True)
            choice.add_argument("--gazetteer", help="Parquet table of phrase and label")
            choice.add_argument(
                "--tagger", help="folder of a model saved by the train command"
            )
            choice.add_argument(
                "--spacy-model", help="name of an installed spaCy model"
            )
            options.add_argument(
                "--excluded",
                nargs="*",
                default=NUMERIC_LABELS,
                help="labels to leave out",
            )
        return options

    options = command(news, "root", "schema", recognises=True)
    options.add_argument("--year", type=int, default=DEFAULT_YEAR)
    options.add_argument("--comments-above", type=int, default=COMMENT_THRESHOLD)
    options.add_argument(
        "--start-at", help="resume at merge, recognise, export, load or publish"
    )
    options.add_argument(
        "--single-file", action="store_true", help="one CSV file per export"
    )
    options.add_argument("--mode", default="replace", choices=["replace", "append"])
    options.add_argument("--jdbc-url", help="also publish the star to this database")
    options.add_argument("--jdbc-schema", help="its schema; by default SCHEMA")
    options.add_argument(
        "--jdbc-properties", help="JSON file of its driver, user and password"
    )

    options = command(archive, "root", "schema")
    options.add_argument("cutoff", type=datetime.date.fromisoformat)

    options = command(refresh, "root", recognises=True)
    options.add_argument("date", type=datetime.date.fromisoformat)
    options.add_argument("run_no", type=int)
    options.add_argument("--comments-above", type=int, default=COMMENT_THRESHOLD)

    options = command(train, "tagged", "model")
    options.add_argument(
        "--max-labels", type=int, default=MAX_LABELS, help="5 MB of model each"
    )

    options = command(plays, "root", "schema")
    options.add_argument(
        "--start-at", help="resume at staging, fact, dimensions or check"
    )
    options.add_argument("--mode", default="replace", choices=["replace", "append"])

    command(deliveries, "root", "schema")

    options = command(stage, "root", "schema")
    options.add_argument("table", choices=[STAGING_EVENTS.name, STAGING_SONGS.name])
    options.add_argument("folder")
    options.add_argument("--type", default="json", choices=["json", "csv"])
    options.add_argument("--paths-file", help="JSON paths, one for each column")
    options.add_argument("--delimiter", default=CsvDialect.delimiter)
    options.add_argument("--quote", default=CsvDialect.quote)
    options.add_argument("--header-lines", type=int, default=CsvDialect.header_lines)

    options = command(append, "root", "schema")
    options.add_argument("run_no", type=int)
    options.add_argument(
        "--start", type=datetime.datetime.fromisoformat, help="UTC, included"
    )
    options.add_argument(
        "--end", type=datetime.datetime.fromisoformat, help="UTC, excluded"
    )

    options = command(report)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session that ``spark-submit`` has configured, or in a local one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trendloom").setLevel(logging.INFO)
    args.job(SparkSession.builder.appName("trendloom").getOrCreate(), args)
