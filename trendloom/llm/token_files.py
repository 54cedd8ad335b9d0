"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by document id.

A folder contains ``tokens-*.s8b`` files and a Parquet ``manifest`` of their segments. A file is a
sequence of segments, each holding complete documents. A segment consists of :data:`MAGIC`, the item
count of each of :data:`SECTIONS` as 64-bit integers, and the sections, each padded to an 8-byte
boundary. All values are little-endian.

Each task attempt writes to a unique file name, and the manifest lists only attempts that Spark
committed. Retries and lost executors may leave orphan files, which readers never open.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from trendloom.llm.byte_level import broadcast_tokenizer
from trendloom.llm.encoding import ID_TYPE, EncodedRows, encode_batches
from trendloom.llm.simple8b import PackedIds, pack_ids, unpack_ids
from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import batch_ranges
from trendloom.operators.lineage import materialise
from trendloom.session import shuffle_partitions
from trendloom.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    make_folder,
    require_complete,
)

MAGIC = b"S8BTOK01"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_id_is_null": "?",
    "doc_bounds": "<i8",
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "words": "<u8",
    "escapes": "<u4",
}
SEGMENT_SCHEMA = (
    "part bigint, file string, offset bigint, size bigint, crc32 bigint, n_ids bigint"
)
DECODE_BATCH_SIZE = 1 << 18


def write_token_files(
    documents: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id``, and write the ids to ``folder``.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Every row is
    written: rows with the same ``doc_id`` are sorted by text hash, and null ids sort last. Other
    columns are ignored. Empty input gives an empty manifest. Raises ``FileExistsError`` if the
    folder already has a manifest. Executors access the folder through ``pyarrow.fs``.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder_uri = make_folder(spark, folder)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, tokenizer_broadcast.value, end_id)
        if first_batch := next(encoded, None):
            yield pa.RecordBatch.from_pylist(
                _write_file(folder_uri, chain([first_batch], encoded))
            )

    # The last sort key lets even exact duplicates spread across range partitions, limiting skew.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_documents = (
        documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .orderBy(*sort_keys)
        .select("doc_id", "text")
    )
    segments = materialise(sorted_documents.mapInArrow(write_partition, SEGMENT_SCHEMA))
    _with_start_offsets(segments).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``(doc_id, start, ids)`` row per document, failing on a corrupt segment.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of
    little-endian unsigned 32-bit integers, including the end id.
    """
    require_complete(spark, f"{folder}/manifest")
    folder_uri = make_folder(spark, folder)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder_uri)
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{segment['file']}") as file:
                content = file.read_at(segment["size"], segment["offset"])
            if not content.startswith(MAGIC) or zlib.crc32(content) != segment["crc32"]:
                raise ValueError(
                    f"{segment['file']} is damaged after byte {segment['offset']}"
                )
            yield from _decode_segment(content, segment["start"])

    manifest = spark.read.schema(f"{SEGMENT_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(shuffle_partitions(spark), "start")
    return repartitioned.mapInArrow(
        read_segments, "doc_id bigint, start bigint, ids binary"
    )


def _with_start_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's global token offset. The unpartitioned window sees one row per file."""
    n_ids = col("n_ids")
    parts = segments.groupBy("part").agg(F.sum(n_ids).alias("n_ids"))
    parts = parts.select(
        "part", (F.sum(n_ids).over(Window.orderBy("part")) - n_ids).alias("start")
    )
    offset_in_part = (
        F.sum(n_ids).over(Window.partitionBy("part").orderBy("offset")) - n_ids
    )
    return segments.join(parts, "part").withColumn(
        "start", col("start") + offset_in_part
    )


def _resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, path = folder_uri.partition(":")
    if scheme == "file":
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _write_file(folder_uri: str, encoded: Iterator[EncodedRows]) -> list[dict]:
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.s8b"
    file_system, root = _resolve_filesystem(folder_uri)
    segments = []
    with file_system.open_output_stream(f"{root}/{name}") as file:
        for documents in encoded:
            content = _encode_segment(documents)
            entry = {
                "part": partition_id,
                "file": name,
                "offset": file.tell(),
                "size": len(content),
            }
            segments.append(
                {**entry, "crc32": zlib.crc32(content), "n_ids": len(documents.ids)}
            )
            file.write(content)
    return segments


def _encode_segment(documents: EncodedRows) -> bytes:
    doc_ids = documents.rows["doc_id"]
    values = [
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        documents.bounds,
        *pack_ids(documents.ids),
    ]
    sections = [
        np.asarray(value, dtype) for value, dtype in zip(values, SECTIONS.values())
    ]
    header = np.array([len(section) for section in sections], "<i8")
    padded = [part.tobytes() + bytes(-part.nbytes % 8) for part in [header, *sections]]
    return b"".join([MAGIC, *padded])


def _decode_segment(content: bytes, token_offset: int) -> Iterator[pa.RecordBatch]:
    header = np.frombuffer(content, "<i8", len(SECTIONS), len(MAGIC))
    sections, offset = [], len(MAGIC) + header.nbytes
    for dtype, count in zip(SECTIONS.values(), header):
        sections.append(section := np.frombuffer(content, dtype, count, offset))
        offset += section.nbytes + -section.nbytes % 8
    doc_ids, is_null, bounds, *packed = sections
    for start, stop in batch_ranges(bounds, DECODE_BATCH_SIZE):
        ids = unpack_ids(PackedIds(*packed), bounds[start], bounds[stop]).astype(
            ID_TYPE
        )
        offsets = (
            (bounds[start : stop + 1] - bounds[start]) * ID_TYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start:stop], mask=is_null[start:stop]),
                "start": token_offset + bounds[start:stop],
                "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
            }
        )
