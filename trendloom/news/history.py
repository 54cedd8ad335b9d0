"""Archive old facts into monthly aggregates to limit the size of the star schema.

Four tables must be updated together, and Parquet has no transactions. Their new contents are
therefore staged in a write-ahead journal before overwriting the tables. Applying the journal is
idempotent, and each run first replays any journal left by an interrupted run.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trendloom.functions.times import month_start
from trendloom.news.star import DIMENSIONS, FACT_KEYS, STAR_TABLES
from trendloom.operators.joins import salted_join
from trendloom.session import map_concurrently
from trendloom.sources import files
from trendloom.sources.warehouse import Field, Table, Warehouse

FACT_MONTHLY = Table(
    "fact_monthly",
    (
        Field("month", "date", required=True),
        Field("ner_id", required=True),
        Field("mentions", "bigint", required=True),
    ),
    key=("month", "ner_id"),
)
ARCHIVED_STAR_TABLES = (*STAR_TABLES, FACT_MONTHLY)
CHANGED_TABLES = ("fact_monthly", "fact_news", "dim_title", "dim_date")


def archive_history(warehouse: Warehouse, cutoff: datetime.date) -> None:
    """Roll up facts before ``cutoff`` into ``fact_monthly`` and delete them from ``fact_news``.

    Title and date rows that are no longer referenced are also deleted. IDs and each entity's
    monthly totals are preserved. The warehouse must declare the ``ARCHIVED_STAR_TABLES``.
    """
    spark = warehouse.spark
    journal_dir = f"{warehouse.location}/archive_journal"

    def write_journal(table_dfs: dict[str, DataFrame]) -> None:
        def stage_table(name: str) -> None:
            table_dfs[name].write.mode("overwrite").parquet(f"{journal_dir}/{name}")

        map_concurrently(spark, stage_table, table_dfs)

    def load_staged_table(name: str) -> None:
        df = spark.read.schema(warehouse.table(name).schema).parquet(
            f"{journal_dir}/{name}"
        )
        warehouse.load(name, df)

    def apply_journal(run_no: int) -> None:
        map_concurrently(spark, load_staged_table, CHANGED_TABLES)
        files.write_text(spark, f"{journal_dir}/applied/{run_no}", "")
        write_journal({name: warehouse.read(name).limit(0) for name in CHANGED_TABLES})

    last_run_no = max(
        map(int, files.list_names(spark, f"{journal_dir}/ready")), default=0
    )
    if last_run_no and not files.exists(spark, f"{journal_dir}/applied/{last_run_no}"):
        apply_journal(last_run_no)
    write_journal(_build_archived_tables(warehouse, cutoff))
    files.write_text(spark, f"{journal_dir}/ready/{last_run_no + 1}", "")
    apply_journal(last_run_no + 1)


def _build_archived_tables(
    warehouse: Warehouse, cutoff: datetime.date
) -> dict[str, DataFrame]:
    """Build the new contents of ``CHANGED_TABLES``. Appended dimensions may have duplicates."""
    old_dates_df = warehouse.read("dim_date").filter(col("date") < cutoff)
    months_df = old_dates_df.select("id", month_start(col("date"))).toDF(
        "date_id", "month"
    )
    facts_df = salted_join(
        warehouse.read("fact_news"), months_df.distinct(), ["date_id"], "left"
    )
    retained_df = facts_df.filter(col("month").isNull()).select(*FACT_KEYS)
    monthly_df = (
        facts_df.select("month", "ner_id", lit(1).alias("mentions"))
        .dropna(subset=["month"])
        .unionByName(warehouse.read(FACT_MONTHLY.name))
        .groupBy(*FACT_MONTHLY.key)
        .agg(F.sum("mentions").alias("mentions"))
    )
    table_dfs = {"fact_monthly": monthly_df, "fact_news": retained_df}
    for name in ("dim_title", "dim_date"):
        referenced_ids_df = retained_df.select(
            col(DIMENSIONS[name][0]).alias("id")
        ).distinct()
        dim_df = warehouse.read(name)
        table_dfs[name] = dim_df.join(referenced_ids_df, "id", "left_semi").select(
            *dim_df.columns
        )
    return table_dfs
