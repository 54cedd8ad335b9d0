"""Parquet tables with idempotent batch appends, so that retries cannot duplicate rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from trendloom.sources import files
from trendloom.sources.partitioned import write_partitioned


class BatchTable:
    """A table with one ``batch=<n>`` partition per write.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Readers therefore never see
    partial writes, and rewriting a committed batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._finished: set[int] = set()

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        if batch not in self._finished and files.is_complete(
            self.spark, self._folder(batch)
        ):
            self._finished.add(batch)
        return batch in self._finished

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = files.list_names(self.spark, self.path)
        matches = filter(None, (re.fullmatch(r"batch=(-?\d+)", name) for name in names))
        return sorted(filter(self.has, (int(match[1]) for match in matches)))

    def next_batch(self) -> int:
        """Return the highest committed batch number plus one, or 0 for an empty table."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has(batch):
            write_partitioned(df, self._folder(batch), self.partition_by, "overwrite")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those below ``before``, with the ``batch`` column."""
        return self._read(
            [batch for batch in self.batches() if before is None or batch < before]
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it is not committed."""
        return self._read([batch] if self.has(batch) else []).drop("batch")

    def _read(self, batches: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from batches of upserts, keeping the ``batch`` column."""
    value_cols = [name for name in changes.columns if name not in keys]
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*value_cols), "batch").alias("latest")
    )
    return latest.select(*keys, "latest.*")


def get_latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from batches of upserts, dropping the ``batch`` column."""
    return latest_changes(changes, keys).drop("batch")
