"""Pair generation within a small array column, such as the names in one title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, size

# Number of array positions for which each chunk row generates pairs.
LIST_CHUNK_SIZE = 32


def aggregate_and_chunk_lists(
    df: DataFrame, array_col: str, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by ``array_col`` and ``group_cols``, chunking long arrays in the same shuffle.

    :func:`explode_pairs` then expands a repeated array only once, and the chunks of a long array
    are expanded by different tasks.
    """
    chunk_starts = sequence(lit(1), size(array_col) - 1, lit(LIST_CHUNK_SIZE))
    chunks = df.filter(size(array_col) > 1).withColumn("strip", explode(chunk_starts))
    return chunks.groupBy(array_col, "strip", *group_cols).agg(*aggs)


def explode_pairs(chunks: DataFrame, array_col: str) -> DataFrame:
    """Explode :func:`aggregate_and_chunk_lists` output to one row per pair, ``a`` before ``b``."""
    right = F.slice(array_col, col("strip") + col("offset") + 1, size(array_col))
    left = posexplode(F.slice(array_col, col("strip"), LIST_CHUNK_SIZE)).alias(
        "offset", "a"
    )
    return (
        chunks.select("*", left)
        .withColumn("b", explode(right))
        .drop(array_col, "strip", "offset")
    )
