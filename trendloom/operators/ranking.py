"""Ranking and order statistics that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, when

from trendloom.session import shuffle_partitions


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a 1-based ``rank`` column.

    This pattern lets Spark limit each task's rows to ``k`` per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= k)


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``.

    The final step merges ``n`` rows from every partition, so a large scan is first coalesced to
    roughly the number of tasks that can run concurrently.
    """
    spark = df.sparkSession
    n_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return df.coalesce(n_partitions).orderBy(*order_by).limit(n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(struct(-col(count_col), col(value_col)))[value_col]


def value_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, so windows run over values instead of rows.

    ``frequency`` is the value's row count, ``above`` is the number of rows in the group with a
    greater value, and ``group_rows`` is the group's total row count.
    """
    group_window = Window.partitionBy(*group_cols)
    desc_window = group_window.orderBy(desc(value_col))
    return (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn("above", F.sum("frequency").over(desc_window) - col("frequency"))
        .withColumn("group_rows", F.sum("frequency").over(group_window))
    )


def histogram_median(value_col: str) -> Column:
    """Aggregate one group of a :func:`value_histogram` to its exact median."""
    above, total = col("above"), col("group_rows")
    contains_midpoint = (2 * above <= total) & (total <= 2 * (above + col("frequency")))
    return avg(when(contains_midpoint, col(value_col)))
