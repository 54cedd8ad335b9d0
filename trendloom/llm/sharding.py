"""Assign rows to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev" (2016). Slot counts differ by at most one across
shards, and adding or removing a shard remaps few of the other shards' keys.
"""

import math
from collections.abc import Iterable
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

DEFAULT_SLOTS = 65_537

# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 1 << 21


def build_maglev_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table.

    Shards claim their most preferred free slot in round-robin order. Each shard's preference list
    starts at a hashed offset and advances by a hashed stride. The number of slots must be prime so
    that every stride visits all slots.
    """
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(f"Need 1 <= shards <= slots <= {MAX_SLOTS}")
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, not {slots}")
    preferences = {}
    for shard in shards:
        offset, stride = (xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1))
        preferences[shard] = count(offset % slots, stride % (slots - 1) + 1)
    table = [None] * slots
    for shard in islice(cycle(shards), slots):
        free_position = next(
            position
            for position in preferences[shard]
            if table[position % slots] is None
        )
        table[free_position % slots] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to ``df``, using a broadcast lookup to avoid a shuffle.

    The slot is the key's XXH64 hash modulo ``slots``, so it is independent of other columns and
    rows. Rows with equal keys share a shard, as do all rows with a null key. No rows are dropped,
    and empty input returns an empty result. Existing ``slot`` or ``shard`` columns are treated as
    a previous assignment and overwritten; all other columns pass through unchanged.
    """
    shard_by_slot = pa.array(build_maglev_table(shards, slots), pa.int32())
    lookup_table = pa.table(
        {"slot": pa.array(range(slots), pa.int32()), "shard": shard_by_slot}
    )
    slot = pmod(xxhash64(key), lit(slots)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write :func:`assign_shards` output to a new ``output_dir/shard=N`` dataset and read it back.

    Adaptive query execution splits a skewed shard (e.g. from a hot key) across tasks and files.
    """
    sharded = assign_shards(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded.schema).parquet(output_dir)
