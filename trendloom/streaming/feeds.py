"""Streaming Parquet file sources, and helpers to replay a stored table through them."""

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from trendloom.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in ``landing_dir``, using the declared schema of ``table_name``.

    If ``files_per_batch`` is set, a backlog is processed oldest first in batches of that size.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def split_by_arrival(
    df: DataFrame, arrival_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal parts ordered by the numeric, non-null ``arrival_col``."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        df.agg(percentile_approx(arrival_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [df]
    middle_dfs = [
        df.filter((arrival_col > low) & (arrival_col <= high))
        for low, high in pairwise(bounds)
    ]
    return [
        df.filter(arrival_col <= bounds[0]),
        *middle_dfs,
        df.filter(arrival_col > bounds[-1]),
    ]


def replay_deliveries(
    batches: Iterable[DataFrame],
    landing_dir: str,
    start_job: Callable[[], StreamingQuery],
) -> None:
    """Backfill a job by writing each historical batch to ``landing_dir`` and running the job.

    The job stops after every batch and resumes from its checkpoint for the next.
    """
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_dir)
        start_job().awaitTermination()
