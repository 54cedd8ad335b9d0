"""Deterministic, size-bounded text sampling for model training."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, xxhash64

from trendloom.llm.tables import text_or_empty
from trendloom.operators.lineage import materialise

MAX_SAMPLE_BYTES = 32 << 20


def sample_ids(df: DataFrame, id_column: str, sample_size: int) -> set[int]:
    """Return up to ``sample_size`` integer ids with the lowest hashes, reading only ``id_column``."""
    ids = df.select(id_column).dropna().orderBy(xxhash64(id_column)).limit(sample_size)
    return {row[0] for row in ids.collect()}


def isin_ids(id_column: str, ids: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integer ids in one JVM call instead of several per id."""
    id_list = ", ".join(str(int(value)) for value in sorted(ids))
    return expr(f"`{id_column}` IN ({id_list})") if id_list else lit(False)


def select_texts_by_id(
    df: DataFrame,
    id_column: str,
    text_column: str,
    ids: Iterable[int],
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Return ``(id, text)`` for ``ids``, deduplicated by text and capped at ``max_bytes`` in total.

    Each id contributes at most one text, and texts are never truncated. The id filter is pushed
    down to the scan, so files with no matching ids can be skipped.
    """
    sampled = df.filter(isin_ids(id_column, ids)).groupBy(col(id_column).alias("id"))
    sampled = materialise(sampled.agg(F.max(text_or_empty(text_column)).alias("text")))
    sizes = sampled.select(xxhash64("text"), "id", octet_length("text")).collect()
    selected_id_by_hash = {}
    for text_hash, row_id, size in sorted(sizes):
        if size <= max_bytes and text_hash not in selected_id_by_hash:
            selected_id_by_hash[text_hash] = row_id
            max_bytes -= size
    return sampled.filter(isin_ids("id", selected_id_by_hash.values()))
