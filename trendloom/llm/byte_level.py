"""Shared helpers for token counting and encoding with a byte-level BPE tokenizer.

The tokenizer splits text on a fixed pattern and never merges across the splits. Texts can
therefore be split into fragments at guaranteed token boundaries, and each distinct fragment in a
slice is processed only once. For prose, this avoids about 80% of the merge work.
"""

import codecs
import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from trendloom.llm.texts import get_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20

# Larger slices deduplicate more fragments, but need about six times their size in memory.
FRAGMENT_SLICE_BYTES = 9 << 20
SCAN_BYTES = 1 << 18

# Vocabulary alphabet: printable bytes map to themselves, the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
ALPHABET = "".join(
    chr(byte if byte in PRINTABLE_BYTES else 0x100 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# This byte never occurs in valid UTF-8, so it is safe to use as a word separator.
SEPARATOR_BYTE = 0xFF
SEPARATOR = ALPHABET[SEPARATOR_BYTE]

# Latin, Greek or Cyrillic letters after an optional space, which the pre-tokenizer never splits.
SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Byte classes. The four lead bytes cover all non-ASCII whitespace, but also other characters.
WHITESPACE_BYTES = b" \t\n\v\f\r"
POSSIBLE_WHITESPACE_BYTES = WHITESPACE_BYTES + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
PUNCTUATION_BYTES = b".,;:!?"

# A special token ends the preceding segment, which changes how its trailing whitespace is split.
SPECIAL_TOKEN_START_BYTES = b"<["


class Fragments(NamedTuple):
    """Dictionary-encoded text fragments.

    Text ``i`` is the concatenation of ``distinct[index[bounds[i] : bounds[i + 1]]]``.
    The first ``plain`` distinct fragments are single words; the others may need further splitting.
    """

    distinct: pa.Array
    plain: int
    index: np.ndarray
    bounds: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a ``tokenizers`` JSON file on the driver and broadcast its contents.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    if not _supports_fragmentation(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def parse_merges(model: dict) -> list[tuple[str, str]]:
    """Return a model's merges in rank order, accepting both ``"a b"`` strings and pairs."""
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]


def _supports_fragmentation(tokenizer: dict) -> bool:
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    added_fragments = split_into_fragments(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (pre_tokenizer.get("type"), model["type"], tokenizer["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and set(ALPHABET) <= model["vocab"].keys()
        and not any(SEPARATOR in "".join(merge) for merge in model["merges"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].encode()[0] in SPECIAL_TOKEN_START_BYTES
            for token in added_tokens
        )
        and len(added_fragments.index) == len(added_tokens)
    )


def split_into_fragments(texts: pa.Array) -> Fragments:
    """Split texts into fragments that can be tokenised independently. Texts must not be null."""
    data, text_offsets = get_utf8_buffers(texts)
    split_offsets = _find_split_offsets(data, text_offsets)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.string(), len(split_offsets) - 1, buffers
    ).dictionary_encode()
    is_single_word = pc.match_substring_regex(
        encoded.dictionary, SINGLE_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    order = np.argsort(~is_single_word, kind="stable")
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return Fragments(
        distinct=encoded.dictionary.take(order),
        plain=int(is_single_word.sum()),
        index=pa.array(inverse_order).take(encoded.indices).to_numpy(),
        bounds=np.searchsorted(split_offsets, text_offsets.astype(np.int32)),
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return sorted offsets of text boundaries and of splits guaranteed by adjacent byte pairs.

    The last whitespace character before non-whitespace starts a token and, unless it is a space,
    also ends it. Sentence punctuation after a letter starts a token.
    """
    split_before, split_between = 1, 2
    rules = np.zeros((256, 256), np.uint8)
    rules[list(WHITESPACE_BYTES)] = split_before | split_between
    rules[ord(" ")] = split_before
    rules[:, list(POSSIBLE_WHITESPACE_BYTES + SPECIAL_TOKEN_START_BYTES)] = 0
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    rules[np.ix_(letters, list(PUNCTUATION_BYTES))] = split_between

    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    offset_chunks = []
    for start in range(0, len(is_split), SCAN_BYTES):
        window = data[start : start + SCAN_BYTES + 1]
        flags = rules.take(window[:-1].astype(np.uint16) << 8 | window[1:])
        # Ignore byte pairs that span a text boundary.
        low, high = np.searchsorted(text_offsets, [start, start + len(flags)], "right")
        flags[text_offsets[low:high] - start - 1] = 0
        is_split[start : start + len(flags)] |= (flags & split_before) > 0
        is_split[start + 1 : start + 1 + len(flags)] |= (flags & split_between) > 0
        offset_chunks.append(
            (start + np.flatnonzero(is_split[start : start + SCAN_BYTES])).astype(
                np.int32
            )
        )
    return np.concatenate(offset_chunks)


def to_byte_alphabet(words: pa.Array) -> str:
    """Encode words in the vocabulary's byte alphabet, each followed by :data:`SEPARATOR`."""
    data, offsets = get_utf8_buffers(words)
    separated = np.insert(data, offsets[1:], SEPARATOR_BYTE)
    return codecs.charmap_decode(separated.tobytes(), "strict", ALPHABET)[0]
