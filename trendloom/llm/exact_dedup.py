"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Each text is keyed by its hash. The index directory maps a key's leading bits to a bucket, and
doubles while any bucket exceeds its capacity (Fagin et al., "Extendible hashing", 1979). Each task
processes a key range and resolves hash collisions by chaining and byte comparison, so correctness
never depends on the hash.

Splitting a bucket cannot separate duplicates of the same text. A bucket that remains over capacity
is instead spread over overflow pages in different partitions. Each page is deduplicated locally,
and only its first copy of each text is compared across pages.
"""

import math
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from trendloom.operators.lineage import materialise_with_metrics
from trendloom.session import shuffle_partitions, work_folder
from trendloom.sources.files import write_text

# The directory is broadcast, and has at most 2**MAX_DEPTH slots.
MAX_DEPTH = 20

# Extra depth beyond what uniformly distributed keys need. Any remaining overflow means a hot key.
DEPTH_HEADROOM = 4

PAGES_PER_PARTITION = 4

# Per-row overhead added to the text size, to limit the row count in buckets of short texts.
ROW_BYTES = 512

BUCKET_SCHEMA = "first_slot bigint, last_slot bigint, first_page bigint, pages bigint"
CHAIN_ENTRY_KEY = ["page", "key", "link"]


class Bucket(NamedTuple):
    """A hash bucket for the keys whose leading ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int

    def halves(self) -> list["Bucket"]:
        return [Bucket(self.depth + 1, 2 * self.prefix + bit) for bit in (0, 1)]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as an empty string."""
    # The pattern skips single spaces, which are by far the most common case.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(documents: DataFrame, **index_options) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per ``(doc_id, text)`` row.

    Texts are compared in full after :func:`normalise_whitespace`, so null and empty texts form one
    group. Exactly one row per group is kept: the one with the smallest id, with nulls last and ties
    broken arbitrarily. Other columns are ignored, and empty input produces an empty result.
    ``index_options`` are passed to :func:`build_index`.
    """
    entries = build_index(documents, **index_options)
    return entries.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(documents: DataFrame, **index_options) -> DataFrame:
    """Deduplicate as in :func:`find_exact_duplicates`, keeping all columns regardless of name."""
    entries = build_index(documents, store_rows=True, **index_options)
    return entries.filter("kept").select("record.*")


def build_index(
    documents: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = 128 << 20,
    key_bits: int = 60,
    store_rows: bool = False,
) -> DataFrame:
    """Write the index's ``directory.csv`` and ``pages`` to a new folder, and return its entries.

    Texts are scanned twice and shuffled once. Buckets hold at most ``bucket_bytes``, and less if
    some shuffle partitions would otherwise stay idle. With ``store_rows`` the head of each group
    carries its whole input row as ``record``. No option changes which rows are equal.
    """
    if not 1 <= key_bits <= 63 or bucket_bytes < 1:
        raise ValueError("key_bits must be from 1 to 63, and bucket_bytes positive")
    spark = documents.sparkSession
    folder = folder or work_folder(spark, "hash_index")
    record = struct("*") if store_rows else lit(False)
    rows = documents.select(
        "doc_id",
        normalise_whitespace(col("text")).alias("body"),
        record.alias("record"),
    ).withColumn("key", shiftrightunsigned(xxhash64("body"), 64 - key_bits))

    overflow_pages, max_depth = _find_overflowing_buckets(rows, bucket_bytes, key_bits)
    directory = grow_directory(overflow_pages, max_depth)
    directory_csv, num_pages = _serialise_directory(directory, overflow_pages)
    write_text(spark, f"{folder}/directory.csv", directory_csv)
    buckets = spark.read.csv(f"{folder}/directory.csv", BUCKET_SCHEMA)

    slot = shiftright("key", key_bits - (len(directory).bit_length() - 1))
    partitioned = _repartition_by_page(
        rows.withColumn("slot", slot), buckets, num_pages
    )
    if store_rows:
        # Normalise again after the shuffle to avoid shuffling both the raw and normalised text.
        partitioned = partitioned.withColumn(
            "body", normalise_whitespace(col("record.text"))
        )
    entries = _build_hash_chains(partitioned)
    entries.write.parquet(f"{folder}/pages")
    return _merge_overflow(spark.read.schema(entries.schema).parquet(f"{folder}/pages"))


def grow_directory(
    overflow_pages: Mapping[Bucket, int], max_depth: int
) -> list[Bucket]:
    """Return each slot's bucket. Each doubling splits overflowing buckets and repeats the rest."""
    directory = [Bucket(0, 0)]
    while len(directory) < 2 ** max_depth and not overflow_pages.keys().isdisjoint(
        directory
    ):
        directory = [
            entry
            for bucket in directory
            for entry in (
                bucket.halves() if bucket in overflow_pages else [bucket, bucket]
            )
        ]
    return directory


def _find_overflowing_buckets(
    rows: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[dict[Bucket, int], int]:
    """Return the page counts of overflowing buckets at every depth, and the maximum depth."""
    prefix_bits = min(MAX_DEPTH, key_bits)
    prefix_sizes, metrics = materialise_with_metrics(
        rows.groupBy(shiftright("key", key_bits - prefix_bits).alias("prefix")).agg(
            F.sum(octet_length("body").cast("bigint") + ROW_BYTES).alias("load")
        ),
        load=F.sum("load"),
    )
    total_bytes = metrics["load"] or 1
    bytes_per_page = total_bytes // (
        PAGES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
    capacity = min(bucket_bytes, max(bytes_per_page, ROW_BYTES))
    max_depth = min(
        prefix_bits, (total_bytes // capacity).bit_length() + DEPTH_HEADROOM
    )

    depth = explode(sequence(lit(0), lit(max_depth)))
    prefix = call_function("shiftright", col("prefix"), prefix_bits - col("depth"))
    bucket_sizes = (
        prefix_sizes.withColumn("depth", depth)
        .groupBy("depth", prefix)
        .agg(F.sum("load").alias("n"))
    )
    overflowing = bucket_sizes.filter(col("n") > capacity).collect()
    return {
        Bucket(*row[:2]): math.ceil(row.n / capacity) for row in overflowing
    }, max_depth


def _serialise_directory(
    directory: list[Bucket], overflow_pages: Mapping[Bucket, int]
) -> tuple[str, int]:
    """Return the directory as :data:`BUCKET_SCHEMA` CSV rows in key order, and the page count."""
    lines, slot, page = [], 0, 0
    for bucket, group in groupby(directory):
        num_slots = len(list(group))
        num_pages = overflow_pages.get(bucket, 1)
        lines.append(f"{slot},{slot + num_slots - 1},{page},{num_pages}\n")
        slot, page = slot + num_slots, page + num_pages
    return "".join(lines), page


def _repartition_by_page(
    rows: DataFrame, buckets: DataFrame, num_pages: int
) -> DataFrame:
    slots = buckets.withColumn("slot", explode(sequence("first_slot", "last_slot")))
    # Salt with the partition id to spread rows with duplicate ids; it is stable across retries.
    page = col("first_page") + pmod(xxhash64("doc_id", spark_partition_id()), "pages")
    paged_rows = rows.join(broadcast(slots), "slot", "left").select(
        "doc_id",
        "body",
        "record",
        "key",
        page.alias("page"),
        expr("pages > 1 AS overflow"),
    )
    partition_id = (col("page") / PAGES_PER_PARTITION).cast("int")
    return paged_rows.withColumn("owner", partition_id).repartitionById(
        math.ceil(num_pages / PAGES_PER_PARTITION), "owner"
    )


def _build_hash_chains(partitioned: DataFrame) -> DataFrame:
    """Rank the distinct texts per key and page, and summarise their duplicates within the page."""
    chain_cols = ["key", "owner", "page"]
    id_order = asc_nulls_last("doc_id")
    duplicate_window = Window.partitionBy(*chain_cols, "body")
    chained = partitioned.sortWithinPartitions(
        *chain_cols, "body", id_order
    ).withColumns(
        {
            "link": dense_rank().over(Window.partitionBy(*chain_cols).orderBy("body")),
            "kept": row_number().over(duplicate_window.orderBy(id_order)) == 1,
            "keep_id": F.min("doc_id").over(duplicate_window),
            "group_size": count("*").over(duplicate_window),
        }
    )
    output_cols = {
        "text_sha256": sha2("body", 256),
        "body": when(col("kept") & col("overflow"), col("body")),
        "record": when(col("kept"), col("record")),
    }
    return chained.withColumns(output_cols).drop("owner")


def _merge_overflow(entries: DataFrame) -> DataFrame:
    """Merge the per-page deduplication results of overflow pages into global duplicate groups."""
    overflow_entries = entries.filter("overflow")
    canonical = F.min(struct(isnull("keep_id"), "keep_id", "page"))
    groups = (
        overflow_entries.filter("kept")
        .groupBy("key", "body")
        .agg(
            canonical["keep_id"].alias("keep_id"),
            canonical["page"].alias("keep_page"),
            F.sum("group_size").alias("group_size"),
            collect_list(struct("page", "link")).alias("links"),
        )
        .select("key", "keep_id", "keep_page", "group_size", inline("links"))
    )
    merged = (
        overflow_entries.drop("keep_id", "group_size")
        .join(groups, CHAIN_ENTRY_KEY)
        .withColumn("kept", col("kept") & (col("page") == col("keep_page")))
        .drop("keep_page")
    )
    return entries.filter(~col("overflow")).unionByName(merged).drop("body", "overflow")
