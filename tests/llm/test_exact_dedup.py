"""Tests for exact deduplication with the extendible hash index, against a Python reference."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, collect_ids_and_texts
from trendloom.llm.exact_dedup import (
    Bucket,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"{LONG_TEXT}!"),
    (21, " One"),
    (22, "one"),
    *[(doc_id, f"text {doc_id % 40}") for doc_id in range(100, 200)],
    *[(doc_id, "hot\ntext") for doc_id in range(299, 199, -1)],
    *[(200, "hot\ntext")] * 30,
]


def expected_dedup_results(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 4_000}, {"bucket_bytes": 20_000, "key_bits": 2}],
    ids=["default", "overflowing", "colliding"],
)
def test_results_are_independent_of_bucket_size_and_hash_collisions(spark, options):
    actual = find_exact_duplicates(documents(spark, ROWS), **options).collect()
    assert Counter(map(tuple, actual)) == expected_dedup_results(ROWS)


def test_keeps_one_intact_row_per_duplicate_group(spark):
    deduplicated = collect_ids_and_texts(
        drop_exact_duplicates(documents(spark, ROWS), bucket_bytes=20_000)
    )
    expected = Counter(
        result[0] for result in expected_dedup_results(ROWS) if result[3]
    )
    assert Counter(doc_id for doc_id, _ in deduplicated.elements()) == expected
    assert set(deduplicated) <= set(ROWS)


def test_directory_doubling_splits_only_overfull_buckets():
    overfull = {Bucket(0, 0): 9, Bucket(1, 1): 8, Bucket(2, 2): 7, Bucket(3, 5): 7}
    expected = [*[Bucket(1, 0)] * 4, Bucket(3, 4), Bucket(3, 5), *[Bucket(2, 3)] * 2]
    assert grow_directory(overfull, max_depth=3) == expected
    assert grow_directory({}, max_depth=3) == [Bucket(0, 0)]


def test_hot_key_is_spread_across_overflow_pages(spark, tmp_path):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs = spark.range(6_000).select(col("id").alias("doc_id"), text.alias("text"))
    index_df = build_index(docs, str(tmp_path / "index"), bucket_bytes=100_000)
    assert index_df.groupBy("page").count().agg(F.max("count")).first()[0] < 300
    assert index_df.filter("keep_id = 0 AND group_size = 2000").count() == 2_000
    assert (tmp_path / "index" / "directory.csv").exists()
