"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from trendloom.session import shuffle_partitions

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 200


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_hashes: Sequence[int] = (),
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows. Otherwise it
    splits each skewed fact partition across several tasks, but only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the
    same keys, before or after the join, would silently disable that. Adding the key hash to the
    join keys gives the join its own shuffles, so skew splitting is always available.

    Keys in ``hot_hashes`` (see :func:`find_hot_keys`) are also salted. The join keys must have the
    same types on both sides, and ``how`` must be an inner join or any kind of left join.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"A lookup is an inner or left join, not {how!r}")
    fact_bucket = lookup_bucket = F.hash(*on)
    if hot_hashes:
        n_salts = shuffle_partitions(facts.sparkSession)
        is_hot = F.hash(*on).isin(*hot_hashes)
        all_salts = sequence(lit(0), lit(n_salts - 1))
        # Salt by partition id: it also spreads exact duplicates and is stable across task retries.
        fact_bucket = when(is_hot, spark_partition_id() % n_salts).otherwise(
            fact_bucket
        )
        lookup_bucket = explode(when(is_hot, all_salts).otherwise(array(lookup_bucket)))
    return (
        facts.withColumn("key_bucket", fact_bucket)
        .join(lookup.withColumn("key_bucket", lookup_bucket), ["key_bucket", *on], how)
        .drop("key_bucket")
    )


def shuffled_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` as a sort-merge join, never broadcasting either side.

    Spark estimates the size of exploded rows from their source file, so a broadcast can far exceed
    the threshold. It also ignores the cumulative size of broadcasts across iterations.
    """
    return lookup_join(facts, lookup.hint("merge"), on)


def find_hot_keys(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the join keys to salt, using one scan of the facts' key columns.

    The scan is skipped if either side is small enough for Spark to broadcast.
    """
    if _fits_broadcast(lookup) or _fits_broadcast(facts):
        return []
    top_keys = call_function("approx_top_k", F.hash(*on), lit(MAX_HOT_KEYS))
    row_count, key_counts = facts.agg(F.count("*"), top_keys).first()
    return [
        key_hash for key_hash, count in key_counts if count * MAX_HOT_KEYS >= row_count
    ]


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in unaggregated facts and run :func:`lookup_join` with those keys salted.

    AQE detects skew from compressed partition sizes, so it underestimates keys whose rows are
    mostly duplicates. Pre-aggregated facts have no such duplicates.
    """
    return lookup_join(facts, lookup, on, how, find_hot_keys(facts, lookup, on))


def _fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    # Leave headroom for the bucket column that the join adds.
    return 2 * estimated_bytes <= conf.autoBroadcastJoinThreshold()
