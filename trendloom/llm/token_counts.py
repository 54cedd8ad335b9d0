"""Count byte-pair encoding (BPE) tokens with a heap and a linked list, without producing ids."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from trendloom.llm.byte_level import (
    FRAGMENT_SLICE_BYTES,
    SEPARATOR,
    broadcast_tokenizer,
    split_into_fragments,
    parse_merges,
    to_byte_alphabet,
)
from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import sizes_to_offsets, make_text_udf


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each ``(doc_id, text)`` row, without a shuffle.

    Counts match the ``tokenizers`` library's encoding lengths when no special tokens are inserted.
    A special token that appears in the text counts as one token. Null and empty texts count as 0,
    and long texts are not truncated. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input gives an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    count_udf = make_text_udf(
        lambda: TokenCounter(tokenizer_broadcast.value).count_texts,
        "bigint",
        FRAGMENT_SLICE_BYTES,
    )
    return documents.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in ``word``, merging the lowest-ranked pair first (leftmost on ties).

    Runs in O(n log n), so a very long word does not become a bottleneck.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The last node is a sentinel for both ends of the list. Nodes removed by a merge hold None.
    symbols = [*word, None]
    next_index = [*range(1, len(symbols)), -1]
    prev_index = [*range(-1, len(word))]
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_node = prev_index[left]
        next_node = next_index[right]
        next_index[left], prev_index[next_node] = next_node, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_node], merged))) is not None:
            heappush(heap, (rank, prev_node))
        if (rank := get_rank((merged, symbols[next_node]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks; the vocabulary is not needed."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        self.ranks = {
            pair: rank for rank, pair in enumerate(parse_merges(tokenizer["model"]))
        }
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self.specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.splitter = ByteLevel(add_prefix_space=False)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        distinct, n_plain, indices, bounds = split_into_fragments(texts)
        counts = [
            *map(
                self._count_word,
                to_byte_alphabet(distinct[:n_plain]).split(SEPARATOR)[:-1],
            )
        ]
        counts += map(self._count_fragment, distinct[n_plain:].to_pylist())
        token_offsets = sizes_to_offsets(
            pa.array(counts, pa.int32()).take(indices).to_numpy()
        )
        return pa.array(token_offsets[bounds[1:]] - token_offsets[bounds[:-1]])

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(word, self.ranks)

    def _count_fragment(self, fragment: str) -> int:
        parts = self.specials.split(fragment)
        words = (
            word for text in parts for word, _ in self.splitter.pre_tokenize_str(text)
        )
        return len(parts) - 1 + sum(map(self._count_word, words))
