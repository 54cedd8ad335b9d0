"""Tests for Maglev sharding: lookup table balance, stability and row preservation."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_ids_and_texts
from tests.support import get_physical_plan
from trendloom.llm.sharding import assign_shards, build_maglev_table, write_shards


def test_table_is_balanced_and_independent_of_shard_order():
    table = build_maglev_table(range(100))
    assert set(Counter(table).values()) == {655, 656}
    assert table == build_maglev_table([*reversed(range(100)), 5])


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(100))
    after = build_maglev_table(set(range(100)) - {37})
    assert sum(old != new for old, new in zip(before, after) if old != 37) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1], 9), ([1], 1), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, slots)


def test_assigns_shards_by_key_only_without_shuffle(spark):
    stale_columns = {"shard": lit("old"), "slot": lit("old")}
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_ROWS).withColumns(stale_columns), range(5), slots=101
    )
    table = build_maglev_table(range(5), 101)
    for row in sharded_df.collect():
        key_bytes = (row.doc_id or 0).to_bytes(8, "little", signed=True)
        key_hash = 42 if row.doc_id is None else xxh64_intdigest(key_bytes, 42)
        slot = (key_hash - (key_hash >> 63 << 64)) % 101
        assert (row.slot, row.shard) == (slot, table[slot])
    assert "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    written_df = write_shards(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path / "out"), range(3)
    )
    assert collect_ids_and_texts(written_df.drop("slot", "shard")) == Counter(
        EDGE_CASE_ROWS
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 3
