"""Encode full texts as token ids with the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trendloom.llm.byte_level import (
    FRAGMENT_SLICE_BYTES,
    SEPARATOR,
    Fragments,
    split_into_fragments,
    parse_merges,
    to_byte_alphabet,
)
from trendloom.llm.texts import (
    sizes_to_offsets,
    batch_ranges,
    release_memory,
    get_utf8_buffers,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

FRAGMENTS_PER_CALL = 4096
FRAGMENTS_PER_RESULT = 1 << 17
WORD_GROUP_PATTERN = re.compile(f"(?:[^{SEPARATOR}]+{SEPARATOR}){{1,12}}")


class EncodedRows(NamedTuple):
    """An encoded batch, where row ``i`` has the token ids ``ids[bounds[i] : bounds[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    bounds: np.ndarray


class FragmentEncoder:
    """Encodes deduplicated text fragments with a BPE tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        # Disable the BPE cache: distinct fragments never hit it, and its memory outlives the task.
        self.whole.model = BPE(model["vocab"], parse_merges(model), cache_capacity=0)
        self.whole.no_truncation()
        self.whole.no_padding()
        # Pre-tokenization costs more than the BPE merges, and plain words do not need it.
        self.merges_only = Tokenizer(self.whole.model)
        self.separator_id = self.whole.token_to_id(SEPARATOR)

    def encode(self, fragments: Fragments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-fragment token counts for each batch of distinct fragments."""
        words = fragments.distinct[: fragments.plain]
        others = fragments.distinct[fragments.plain :]
        for encode_fn, texts in (
            (self._encode_words, words),
            (self._encode_texts, others),
        ):
            for start in range(0, len(texts), FRAGMENTS_PER_CALL):
                yield encode_fn(texts[start : start + FRAGMENTS_PER_CALL])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _call_library(
            self.merges_only, WORD_GROUP_PATTERN.findall(to_byte_alphabet(words))
        )
        is_separator = ids == self.separator_id
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _call_library(self.whole, texts.to_pylist())


def _call_library(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[EncodedRows]:
    """Encode the ``text`` column in order, appending ``end_id`` to each text. Assumes no nulls."""
    encoder = None
    for batch in batches:
        encoder = encoder or FragmentEncoder(tokenizer_json)
        for start, stop in batch_ranges(
            get_utf8_buffers(batch["text"])[1], FRAGMENT_SLICE_BYTES
        ):
            yield from _encode_slice(batch[start:stop], encoder, end_id)
    encoder = batch = None
    release_memory()


def _encode_slice(
    rows: pa.RecordBatch, encoder: FragmentEncoder, end_id: int
) -> Iterator[EncodedRows]:
    fragments = split_into_fragments(rows["text"])
    # Arrow would otherwise retain its hash table memory, which numpy and tokenizers cannot reuse.
    pa.default_memory_pool().release_unused()
    # Treat the end token as an extra distinct fragment.
    encoded_batches = [*encoder.encode(fragments), (np.array([end_id], ID_TYPE), [1])]
    lookup_ids, lookup_sizes = map(np.concatenate, zip(*encoded_batches))
    lookup_offsets = sizes_to_offsets(lookup_sizes)
    for start, stop in batch_ranges(fragments.bounds, FRAGMENTS_PER_RESULT):
        row_bounds = fragments.bounds[start : stop + 1]
        index = fragments.index[row_bounds[0] : row_bounds[-1]]
        index = np.insert(
            index, row_bounds[1:] - row_bounds[0], len(fragments.distinct)
        )
        sizes = lookup_sizes.take(index)
        output_offsets = sizes_to_offsets(sizes)
        gather_indices = np.repeat(
            lookup_offsets.take(index) - output_offsets[:-1], sizes
        )
        gather_indices += np.arange(output_offsets[-1])
        token_bounds = output_offsets[
            row_bounds - row_bounds[0] + np.arange(len(row_bounds))
        ]
        yield EncodedRows(
            rows[start:stop], lookup_ids.take(gather_indices), token_bounds
        )
