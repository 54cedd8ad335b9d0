"""Pass complete texts to Python UDFs in Arrow slices of bounded size.

A task's memory usage then depends on the slice size and the longest single text, not on the
partition size.
"""

import ctypes
import gc
import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
STRETCH_LENGTH = 1 << 18

WHITESPACE = re.compile(rb"\s")


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, stop)`` row for each maximal run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def batch_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Batch consecutive runs into ``(start, stop)`` ranges of about ``size``, keeping runs intact."""
    split_points = np.linspace(0, bounds[-1], -(-int(bounds[-1]) // size) + 1)
    return pairwise(
        np.union1d(np.searchsorted(bounds, split_points), [0, len(bounds) - 1]).tolist()
    )


def chunk_text(text: AnyStr, separator: re.Pattern = WHITESPACE) -> Iterator[AnyStr]:
    """Yield ``text`` in chunks of about :data:`STRETCH_LENGTH`, splitting after a ``separator``.

    Tokenized words use many times the memory of the raw text, so long texts are processed in chunks.
    """
    start = 0
    while match := separator.search(text, start + STRETCH_LENGTH):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def release_memory() -> None:
    """Release freed memory to the OS, since a worker may stay idle through all later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_text_udf(
    start: Callable[[], Callable[..., pa.Array]],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a non-null text column and any additional columns.

    ``start`` is called once per task and returns the function applied to each slice.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process_slice = None
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            process_slice = process_slice or start()
            for start_row, stop_row in batch_ranges(
                get_utf8_buffers(columns[0])[1], slice_bytes
            ):
                yield process_slice(*[column[start_row:stop_row] for column in columns])
        process_slice = batch = columns = None
        release_memory()

    return arrow_udf(process_batches, return_type)
