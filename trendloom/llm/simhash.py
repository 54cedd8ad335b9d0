"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Only distinct fingerprints are searched, so exact duplicates add no comparisons. Two fingerprints
within Hamming distance ``r`` match in at least two of any ``r + 2`` bands (Manku et al., "Detecting
near-duplicates for web crawling", 2007), so bucketing on every pair of bands has no false
negatives. Oversized buckets are split into sub-buckets (strips), and the pairs of strips are
distributed across tasks. Each task emits a spanning forest instead of all matching pairs, and the
forests are merged by distributed connected components.
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trendloom.llm.bit_planes import BITS, find_pairs_within_radius
from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import chunk_text, make_text_udf
from trendloom.operators.components import connected_components
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.operators.lineage import materialise, materialise_with_metrics

SEED = 42
MIN_MATCHING_BANDS = 2
SHINGLES_PER_STEP = 1 << 15


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    strip_size: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Documents are connected if their :func:`fingerprint` values, stored as signed longs, are within
    Hamming distance ``radius``. ``component_id`` is the smallest id in the connected component,
    and is null only if all its ids are null. ``strip_size`` bounds the work per pair of strips and
    does not affect the result.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Duplicate rows are preserved, extra columns are ignored, and empty input returns an
    empty result.
    """
    fingerprints = materialise(
        documents.select("doc_id", _compute_fingerprints(shingle_words))
    )
    groups = _find_duplicate_groups(fingerprints, col("doc_id"), radius, strip_size)
    return salted_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    strip_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a digest of the text.
    Texts are joined only against the keys to drop, so they are not shuffled when that set is small.
    """
    row_key = unhex(md5(concat(format_string("%s:", "doc_id"), text_or_empty())))
    records = documents.select(row_key.alias("identity"), struct("*").alias("record"))
    fingerprints = materialise(
        documents.select(
            "doc_id", row_key.alias("identity"), _compute_fingerprints(shingle_words)
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "identity")
    grouped = salted_join(
        fingerprints,
        _find_duplicate_groups(fingerprints, sort_key, radius, strip_size),
        ["fingerprint"],
    )
    is_canonical = (col("first.identity") == col("identity")).alias("wins")
    # Canonical rows with exact duplicates are also dropped, then one copy of each is added back.
    keys_to_drop, metrics = materialise_with_metrics(
        grouped.groupBy("identity", is_canonical)
        .count()
        .filter("NOT wins OR count > 1"),
        winners=count_if("wins"),
    )
    deduplicated = lookup_join(records, keys_to_drop, ["identity"], "left_anti")
    if metrics["winners"]:
        canonical_copies = lookup_join(
            records, keys_to_drop.filter("wins"), ["identity"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["identity"])
        )
    return deduplicated.select("record.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts, and a text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    words = chain.from_iterable(chunk.lower().split() for chunk in chunk_text(text))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shifted_iters = [
        islice(word_iter, offset, None) for offset, word_iter in enumerate(word_iters)
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_iters)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, strip_size: int
) -> DataFrame:
    """Return ``(a, b)`` edges with the same connected components as all pairs within ``radius``."""
    if not 0 <= radius <= BITS - MIN_MATCHING_BANDS or strip_size < 1:
        raise ValueError("radius must be from 0 to 62, and strip_size positive")
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in _build_band_masks(radius)
    ]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    num_strips = ceil(count("*") / strip_size).alias("strips")
    oversized_buckets = materialise(
        bucketed.groupBy("bucket").agg(num_strips).filter("strips > 1")
    )

    strip = pmod(xxhash64("fingerprint"), "strips")
    other_strip = col("other_strip")
    cell_key = xxhash64(
        "bucket", least(strip, other_strip), greatest(strip, other_strip)
    )
    cells = (
        lookup_join(bucketed, oversized_buckets, ["bucket"], "left")
        .fillna({"strips": 1})
        .withColumn("other_strip", explode(sequence(lit(0), col("strips") - 1)))
        .select(cell_key.alias("cell"), "fingerprint")
    )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(rows, radius)
            for rows in _rebatch_by_cell(batches)
            if len(rows)
        )

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return sorted_cells.mapInArrow(build_partition_edges, "a bigint, b bigint")


def _compute_fingerprints(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.uint64()).view(pa.int64())

    return make_text_udf(lambda: fingerprint_batch, "bigint")(text_or_empty()).alias(
        "fingerprint"
    )


def _find_duplicate_groups(
    fingerprints: DataFrame, sort_key: Column, radius: int, strip_size: int
) -> DataFrame:
    """Return ``(fingerprint, first)`` for groups of two or more rows.

    ``first`` is the minimum ``sort_key`` in the group.
    """
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, radius, strip_size)
    )
    members = lookup_join(
        distinct_fingerprints,
        roots.toDF("fingerprint", "root"),
        ["fingerprint"],
        "left",
    )
    members = materialise(members.withColumn("root", coalesce("root", "fingerprint")))
    group_stats = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    duplicates = lookup_join(
        members.select("fingerprint", "root"), group_stats.filter("rows > 1"), ["root"]
    )
    return materialise(duplicates.select("fingerprint", "first"))


def _build_band_masks(radius: int) -> list[int]:
    """Return a bitmask for each pair of bands, as signed longs.

    Bands are interleaved so that the bits that can differ within a bucket are compared early,
    regardless of which bands match.
    """
    num_bands = radius + MIN_MATCHING_BANDS
    bands = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    masks = [sum(band_pair) for band_pair in combinations(bands, MIN_MATCHING_BANDS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``(cell, fingerprint)`` rows so that no cell is split across arrays."""
    pending = np.empty((0, 2), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate([pending, np.column_stack(batch.columns)])
        complete, pending = np.split(rows, [np.searchsorted(rows[:, 0], rows[-1, 0])])
        yield complete
    yield pending


def _build_spanning_forest(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within its cell."""
    cells, fingerprints = np.ascontiguousarray(rows.T)
    roots = np.arange(len(rows))
    for a, b in find_pairs_within_radius(
        fingerprints.view(np.uint64), np.searchsorted(cells, cells, "right"), radius
    ):
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    is_non_root = roots != np.arange(len(rows))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
