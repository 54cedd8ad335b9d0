"""Helpers for truncating lineage and controlling query plans and parallelism."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
)

from trendloom.session import work_folder


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared work folder and read it back, truncating lineage.

    The result survives executor loss, and Spark plans downstream joins from its actual size
    instead of an estimate.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise` and return the result with a dict of the named global aggregates."""
    materialised = materialise(rows)
    return materialised, dict(
        zip(metrics, materialised.agg(*metrics.values()).collect()[0])
    )


class Scratch:
    """Temporary storage for the latest intermediate result of an iterative algorithm or a load.

    It only deletes folders that it created. As a context manager it also deletes the last one on
    exit, so DataFrames read from it must not be used afterwards.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``rows`` like :func:`materialise`, then delete the previous result."""
        folder = work_folder(self._spark, "step")
        rows.write.partitionBy(*partition_by).parquet(folder)
        self._release()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def _release(self) -> None:
        if self._folder:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
            self._folder = None


def with_row_index(rows: DataFrame, index_col: str) -> DataFrame:
    """Materialise ``rows`` and add a consecutive zero-based index in row order.

    Avoids moving all rows to a single partition; only one count per partition is collected.
    """
    materialised = materialise(
        rows.withColumn(index_col, monotonically_increasing_id())
    )
    partition = shiftright(index_col, 33).cast("int")
    position = col(index_col) % 2**33
    counts = dict(materialised.groupBy(partition).count().collect())
    sizes = [
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    ]
    offsets = split(lit(",".join(map(str, accumulate(sizes, initial=0)))), ",")
    return materialised.withColumn(
        index_col, offsets.cast("array<bigint>")[partition] + position
    )


def with_pushdown_barrier(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown does not re-evaluate them.

    Spark inlines a regular column's expression into every filter that it pushes down. It cannot do
    that with the output of a generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    exploded = rows.withColumn("computed", explode(array(values)))
    fields = {name: col("computed")[name] for name in columns}
    return exploded.withColumns(fields).drop("computed")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A scan that already has at least one partition per core is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
