"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.numbers import floor_to_multiple
from trendloom.streaming.state import StateTable

MAX_TIME_RANGES = 8


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``root``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. A job writes each
    table once per batch ID and reads only earlier batches as its state, so a replay neither loses
    nor duplicates data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every``, e.g. '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _state(self, name: str, schema: str, **options) -> StateTable:
        return StateTable(self.spark, f"{self.root}/{name}", schema, **options)


def get_covering_time_ranges(
    df: DataFrame, time_col: Column, day_length: int
) -> list[tuple[int, int]]:
    """Return a few inclusive ``(start, end)`` ranges covering every integer ``time_col`` value.

    The ranges prune a state table's weekly partitions and enable data skipping within them via
    Parquet statistics. They are split at the largest gaps between days, so that one very late row
    does not force a scan of all the history after it.
    """
    daily_df = df.groupBy(floor_to_multiple(time_col, day_length)).agg(
        F.min(time_col), F.max(time_col)
    )
    bounds = sorted(row[1:] for row in daily_df.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_TIME_RANGES - 1], len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]
