"""Tests for SimHash fingerprints, bit-sliced comparison and clustering, against brute force."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.brute_force import find_component_roots
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_ids_and_texts
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from trendloom.llm.bit_planes import find_pairs_within_radius
from trendloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicates,
)
from trendloom.session import scoped_settings


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def generate_clustered_fingerprints(count: int, rng: Random) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        fingerprints = [
            *dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        ]
    return fingerprints


@pytest.fixture(scope="module")
def grouped_rows():
    """Return ``(row, fingerprint, group rows)`` for edge-case rows and a chain of small edits."""
    words = [f"word{i}" for i in range(400)]
    rows = list(EDGE_CASE_ROWS)
    for i in range(60):
        words[i * 6] = "edited"
        rows.append((100 + i * 37 % 60, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    near_pairs = [
        (a, b)
        for a in indices
        for b in indices
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = find_component_roots(near_pairs)
    return [
        (rows[a], fingerprints[a], [rows[b] for b in indices if roots[a] == roots[b]])
        for a in indices
    ]


def min_doc_id(rows: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


@settings(max_examples=200)
@given(st.text("aAbÉ \t\n\x1c\xa0", max_size=20))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_planes_find_exactly_the_pairs_within_radius_per_cell(radius):
    fingerprints = generate_clustered_fingerprints(300, Random(radius)) + [7, 7]
    cell_ends = np.repeat([1, 64, 200, 302], [1, 63, 136, 102])
    pair_batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), cell_ends, radius
    )
    actual = [pair for a, b in pair_batches for pair in zip(a, b)]
    candidates = [(a, b) for a, b in combinations(range(302), 2) if b < cell_ends[a]]
    assert actual == [
        (a, b)
        for a, b in candidates
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("strip_size", [2_048, 16])
def test_splitting_skewed_buckets_preserves_connected_components(spark, strip_size):
    fingerprints = (
        np.array(generate_clustered_fingerprints(500, Random(1)), np.uint64)
        .view(np.int64)
        .tolist()
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    edges = build_fingerprint_edges(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), 3, strip_size
    )
    assert find_component_roots(collect_sorted_rows(edges)) == find_component_roots(
        near_pairs
    )


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    assert (
        build_fingerprint_edges(
            spark.range(1_024).toDF("fingerprint"), 3, 2_048
        ).count()
        < 10 * 1_024
    )


def test_component_id_is_smallest_reachable_doc_id(spark, grouped_rows):
    actual = find_near_duplicates(
        documents(spark, [row for row, _, _ in grouped_rows])
    ).collect()
    expected = Counter(
        (row[0], simhash, min_doc_id(group)) for row, simhash, group in grouped_rows
    )
    assert (
        Counter(
            (doc_id, simhash % 2**64, component_id)
            for doc_id, simhash, component_id in actual
        )
        == expected
    )
    assert any(
        len({reference_fingerprint(t) for _, t in group}) > 3
        for *_, group in grouped_rows[-9:]
    )


def test_keeps_one_intact_row_per_duplicate_group(spark, grouped_rows):
    deduplicated = collect_ids_and_texts(
        drop_near_duplicates(documents(spark, [row for row, *_ in grouped_rows]))
    )
    for _, _, group in grouped_rows:
        assert [row[0] for row in deduplicated.elements() if row in group] == [
            min_doc_id(group)
        ]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    docs = documents(spark, [(i, f"text {i % 2_990}") for i in range(3_000)])
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        deduplicated_df = drop_near_duplicates(docs)
        assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
        assert sorted(
            doc_id for doc_id, _ in collect_ids_and_texts(deduplicated_df)
        ) == list(range(2_990))
