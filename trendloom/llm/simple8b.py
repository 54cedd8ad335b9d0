"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector giving the count and bit width of the codes in its
60-bit payload, with the first code in the lowest bits. A code is the id plus one. Code 0 is an
escape: the id is too wide to pack four per word and is stored in a separate array, so that it does
not widen adjacent codes. Words never span blocks, so any range of blocks can be decoded
independently from its offsets.
"""

from typing import NamedTuple

import numpy as np

from trendloom.llm.texts import sizes_to_offsets

# Codes per word for each selector; the 60 payload bits are divided equally among them.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD_BITS = 60
SELECTOR_BIT_WIDTHS = PAYLOAD_BITS // SELECTOR_COUNTS

IDS_PER_BLOCK = 1024
FIRST_ESCAPED_ID = 2**15 - 1


class PackedIds(NamedTuple):
    """Simple-8b encoded ids with per-block offsets.

    Block ``b`` starts at ``words[word_offsets[b]]`` and ``escapes[escape_offsets[b]]``.
    """

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack_ids(ids: np.ndarray) -> PackedIds:
    """Greedily pack unsigned 32-bit ids into 64-bit words."""
    is_escaped = ids >= FIRST_ESCAPED_ID
    codes = np.where(is_escaped, 0, ids.astype(np.uint16) + 1)
    bit_lengths = np.frexp(np.arange(FIRST_ESCAPED_ID + 1))[1].astype(np.uint8)
    selectors = _best_selectors(
        _pad_to_blocks(bit_lengths.take(codes), PAYLOAD_BITS + 1)
    )
    is_word_start = _word_start_mask(selectors)

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors.take(word_starts)
    codes = _pad_to_blocks(codes, 0).ravel()
    words = word_selectors.astype(np.uint64) << PAYLOAD_BITS
    for indices, count, width in _group_by_selector(word_selectors):
        sources = word_starts[indices]
        payloads = words[indices]
        for slot in range(count):
            payloads |= codes[slot:].take(sources).astype(np.uint64) << slot * width
        words[indices] = payloads
    escape_offsets = sizes_to_offsets(
        np.count_nonzero(_pad_to_blocks(is_escaped, False), axis=1)
    )
    word_offsets = sizes_to_offsets(np.count_nonzero(is_word_start, axis=1))
    return PackedIds(word_offsets, escape_offsets, words, ids[is_escaped])


def unpack_ids(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    code_offsets = sizes_to_offsets(SELECTOR_COUNTS.take(selectors))
    codes = np.empty(code_offsets[-1], np.uint32)
    for indices, count, width in _group_by_selector(selectors):
        targets = code_offsets[indices]
        payloads = words[indices]
        for slot in range(count):
            codes[slot:][targets] = (payloads >> slot * width) & ((1 << width) - 1)
    ids = codes - 1
    ids[codes == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK]


def _pad_to_blocks(values: np.ndarray, fill_value) -> np.ndarray:
    """Reshape into one row per block, right-padding each row with at least one ``fill_value``."""
    n_full, remainder = divmod(len(values), IDS_PER_BLOCK)
    blocks = np.full(
        (n_full + bool(remainder), IDS_PER_BLOCK + 1), fill_value, values.dtype
    )
    blocks[:n_full, :IDS_PER_BLOCK] = values[: n_full * IDS_PER_BLOCK].reshape(
        n_full, IDS_PER_BLOCK
    )
    blocks[n_full:, :remainder] = values[n_full * IDS_PER_BLOCK :]
    return blocks


def _best_selectors(bit_lengths: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position, or 16 for padding."""
    max_bits, window_size = bit_lengths.ravel(), 1
    selectors = np.full(max_bits.shape, len(SELECTOR_COUNTS), np.uint8)
    # If a selector fits, so do all sparser ones, so it is enough to count those that fit.
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist()
    ):
        shift, window_size = count - window_size, count
        max_bits = np.maximum(max_bits[shift:], max_bits[: len(max_bits) - shift])
        selectors[: len(max_bits)] -= max_bits <= width
    return selectors.reshape(bit_lengths.shape)


def _word_start_mask(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions, using a scan vectorised across blocks."""
    steps = np.append(SELECTOR_COUNTS, 0)
    is_word_start = np.zeros(selectors.size, bool)
    positions = np.arange(0, selectors.size, IDS_PER_BLOCK + 1)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + steps.take(selectors.take(positions))
        positions = positions[selectors.take(positions) < len(SELECTOR_COUNTS)]
    return is_word_start.reshape(selectors.shape)


def _group_by_selector(selectors: np.ndarray):
    for selector in np.flatnonzero(np.bincount(selectors)):
        yield np.flatnonzero(selectors == selector), int(
            SELECTOR_COUNTS[selector]
        ), int(SELECTOR_BIT_WIDTHS[selector])
