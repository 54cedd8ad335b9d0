"""Vectorised word splitting and feature hashing of words and their prefixes."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trendloom.llm.texts import sizes_to_offsets, find_true_runs

# 2**32 divided by the golden ratio: the standard constant for multiplicative hashing.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
POSITIONS = 64


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``lengths`` are in code points, relative to the containing text. ``sums`` holds
    prefix sums of the character hashes of all words, and ``firsts`` is each word's offset into it.
    """

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray

    def buckets(self, bits: int, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_length`` characters, to ``bits`` bits, ignoring case."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        hashes = self.sums.take(self.firsts + lengths) - self.sums.take(self.firsts)
        return (hashes + np.uint32(prefix_length or 0)) * GOLDEN_RATIO_32 >> 32 - bits


class WordSplitter:
    """Splits text into alphanumeric runs. Each instance builds a lookup table of all code points."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        chars = code_points.view("U1")
        is_upper = np.strings.isupper(chars)
        chars[is_upper] = np.strings.lower(chars[is_upper])
        self.letter_hashes = np.where(
            np.strings.isalnum(chars), _hash_integers(code_points), 0
        )
        self.position_factors = _hash_integers(~np.arange(POSITIONS, dtype=np.uint32))

    def split(self, texts: Sequence[str]) -> Words:
        """Split ``texts`` into words, preserving order."""
        code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        hashes = self.letter_hashes.take(code_points)
        in_word = hashes != 0
        starts, ends = find_true_runs(in_word).T
        lengths = ends - starts
        word_offsets = sizes_to_offsets(lengths)[:-1]
        hashes = hashes[in_word]
        positions = (
            np.arange(len(hashes)) - np.repeat(word_offsets, lengths)
        ) & POSITIONS - 1
        sums = np.zeros(len(hashes) + 1, np.uint32)
        np.cumsum(
            hashes * self.position_factors.take(positions),
            out=sums[1:],
            dtype=np.uint32,
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return Words(bounds, relative_starts, lengths, word_offsets, sums)


def _hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to odd 32-bit values."""
    for _ in range(3):
        values = (values ^ values >> 15) * GOLDEN_RATIO_32
    return values | 1
