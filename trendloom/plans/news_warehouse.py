"""End-to-end news pipeline: load two CSV sources into a star schema of entity mentions."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from trendloom.news import stages
from trendloom.news.mentions import from_storage_schema
from trendloom.news.star import STAR_TABLES
from trendloom.news.titles import COMMENT_THRESHOLD, DEFAULT_YEAR
from trendloom.plans.stages import run_stages
from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import NUMERIC_LABELS
from trendloom.sources.warehouse import Database, Warehouse


def run_news_warehouse(
    spark: SparkSession,
    root: str,
    schema: str,
    recogniser: Recogniser,
    year: int = DEFAULT_YEAR,
    comments_above: int = COMMENT_THRESHOLD,
    start_at: str | None = None,
    excluded: Collection[str] = NUMERIC_LABELS,
    single_file: bool = False,
    mode: str = "replace",
    database: Database | None = None,
) -> Warehouse:
    """Run the merge, recognise, export and load stages on the files in ``root/landing``.

    The tables are created in the catalog schema ``schema`` and stored in ``root/warehouse``.
    Mentions with an ``excluded`` label are dropped, and ``single_file`` writes each export as one
    file. If ``mode`` is 'append', the load keeps existing rows, so every rerun appends the exports
    again. If ``database`` is given, a final publish stage copies the tables to it.
    """
    warehouse = Warehouse(spark, schema, f"{root}/warehouse", STAR_TABLES)

    def export_mentions() -> None:
        mentions = stages.mentions_dataset(spark, root).read_complete()
        stages.export_stage(from_storage_schema(mentions), root, single_file)

    pipeline = {
        "merge": lambda: stages.merge_stage(
            spark, root, year, comments_above, overwrite=True
        ),
        "recognise": lambda: stages.recognise_stage(spark, root, recogniser, excluded),
        "export": export_mentions,
        "load": lambda: stages.load_stage(warehouse, root, mode),
    }
    if database:
        pipeline["publish"] = lambda: stages.publish_stage(warehouse, database)
    run_stages(pipeline, start_at)
    return warehouse
