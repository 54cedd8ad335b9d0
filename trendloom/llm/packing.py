"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task streams its documents through a fixed number of open windows (bins), so memory use does
not grow with partition size and no text is shuffled. Only the windows still open at the end are
shuffled, to be merged with those of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trendloom.llm.byte_level import broadcast_tokenizer
from trendloom.llm.encoding import ID_TYPE, encode_batches
from trendloom.llm.tables import text_or_empty
from trendloom.operators.lineage import materialise_with_metrics

INTEGER_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
PACKED_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in INTEGER_COLUMNS],
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
ROWS_PER_BATCH = 1024

# A sequence id stores the emitting task's index in its high bits and a counter in its low bits.
TASK_SHIFT = 32

# Number of packing tasks whose leftovers go to one merge task. This bounds the merge input size.
TASKS_PER_MERGE = 8

REMAINING_CAPACITY_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at position ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


@dataclass
class Window:
    """A bin that accumulates the pieces of one sequence. ``room`` is its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise ``(doc_id, text)`` rows and pack them into sequences of at most ``capacity`` tokens.

    The result has one row per piece: ``doc_id``, ``start`` in its document, ``length``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence
    (contiguous from 0) and ``ids`` (little-endian unsigned 32-bit integers). Every token, including
    the ``end_id`` appended to each document, belongs to exactly one piece.

    A document is split only if it exceeds ``capacity``, or to fill a window that would otherwise
    close with more than ``max_padding`` unused positions. At most one sequence per merge task can
    exceed that limit. With ``max_padding=capacity``, documents that fit are never split.

    A null or empty text produces only ``end_id``. Duplicate rows and null document ids are packed
    like any other row, extra columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _chunk_documents(batches, tokenizer_broadcast.value, end_id, capacity)
        return _to_record_batches(
            pack_best_fit(pieces, capacity, open_windows, max_padding), first_task=0
        )

    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    task_id = shiftright("sequence_id", TASK_SHIFT)
    packed, metrics = materialise_with_metrics(
        texts.mapInArrow(pack_partition, from_arrow_schema(PACKED_SCHEMA)),
        last_task=F.max(task_id),
    )
    num_tasks = (metrics["last_task"] or 0) + 1

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        windows = pack_best_fit(
            pieces, capacity, open_windows * TASKS_PER_MERGE, max_padding
        )
        return _to_record_batches(
            merge_partial_windows(windows, max_padding), first_task=num_tasks
        )

    merged = (
        packed.where("leftover")
        .repartitionById(
            -(-num_tasks // TASKS_PER_MERGE), (task_id / TASKS_PER_MERGE).cast("int")
        )
        .sortWithinPartitions(desc("length"), "sequence_id", "offset")
        .select(*Piece._fields)
        .mapInArrow(merge_leftovers, packed.schema)
    )
    return packed.where(~col("leftover")).unionByName(merged).drop("leftover")


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate and pad the pieces of each sequence, returning ``(sequence_id, n_tokens, ids)``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_ids = rpad(
        "ids", capacity * ID_TYPE.itemsize, lit(ID_TYPE.type(pad_id).tobytes())
    )
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Pack pieces into windows by best fit, yielding each window as it closes.

    Each piece goes to the fullest window it fits in. If it fits in none and the ``open_windows``
    limit is reached, the fullest window is closed. Windows still open at the end are yielded last,
    fullest first, and marked as leftovers.
    """
    windows: list[Window] = []
    for piece in pieces:
        while len(windows) == open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if (remaining_capacity := fullest.room) > max_padding:
                fullest.add(piece.part(0, remaining_capacity))
                piece = piece.part(remaining_capacity, piece.length)
            yield fullest
        best_fit_index = bisect_left(windows, piece.length, key=REMAINING_CAPACITY_KEY)
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else Window(capacity)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=REMAINING_CAPACITY_KEY)
        else:
            yield window
    for window in windows:
        window.leftover = True
        yield window


def merge_partial_windows(
    windows: Iterable[Window], max_padding: int
) -> Iterator[Window]:
    """Yield closed windows unchanged, and fill the fullest leftover windows from the emptiest."""
    underfilled = []
    for window in windows:
        if window.leftover and window.room > max_padding:
            underfilled.append(window)
        else:
            yield window
    while underfilled:
        window = underfilled.pop(0)
        while underfilled and window.room > max_padding:
            emptiest = underfilled[-1]
            remaining_capacity = window.room
            piece = emptiest.pieces.pop()
            emptiest.room += piece.length
            window.add(piece.part(0, remaining_capacity))
            if piece.length > remaining_capacity:
                emptiest.add(piece.part(remaining_capacity, piece.length))
            if not emptiest.pieces:
                underfilled.pop()
        yield window


def _chunk_documents(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    end_id: int,
    capacity: int,
) -> Iterator[Piece]:
    for batch, ids, bounds in encode_batches(batches, tokenizer_definition, end_id):
        offsets = bounds.tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for chunk_start in range(doc_start, doc_end, capacity):
                chunk_ids = ids[chunk_start : min(chunk_start + capacity, doc_end)]
                yield Piece(
                    doc_id,
                    chunk_start - doc_start,
                    doc_end - doc_start,
                    chunk_ids.tobytes(),
                )


def _to_record_batches(
    windows: Iterator[Window], first_task: int
) -> Iterator[pa.RecordBatch]:
    first_id = (first_task + TaskContext.get().partitionId()) << TASK_SHIFT
    rows = chain.from_iterable(
        _window_to_rows(*id_and_window)
        for id_and_window in enumerate(windows, first_id)
    )
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([*zip(*batch_rows)], schema=PACKED_SCHEMA)


def _window_to_rows(sequence_id: int, window: Window) -> Iterator[tuple]:
    offset = 0
    for piece in window.pieces:
        doc_id, start, doc_tokens, ids = piece
        yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids, window.leftover
        offset += piece.length
