"""Tests for token counts, encoding, token files and packing, against the reference tokenizer."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    documents,
    library_ids,
    tokenizer_file,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from trendloom.llm import simple8b
from trendloom.llm.encoding import encode_batches
from trendloom.llm.packing import (
    Piece,
    pack_best_fit,
    pack_documents,
    build_padded_sequences,
)
from trendloom.llm.token_counts import TokenCounter, count_merges, count_tokens
from trendloom.llm.token_files import read_token_files, write_token_files
from trendloom.session import scoped_settings

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\0.,;!?'\"-_$aZé×ßж日7²\U0001f600\u0301",
    *[" ", " ", "\n", "'s", "'ll", "the", "<|endoftext|>", "<|", "\U00031350", "ÿ"],
]


def test_fragment_tokenisation_matches_full_text_tokenisation():
    rng = Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    texts += ["a" * 50_000, " " * 5_000, "".join(map(chr, range(0x3000)))]
    expected = [*map(library_ids, texts)]
    tokenizer_json = tokenizer_file().read_text()
    counts = TokenCounter(tokenizer_json).count_texts(pa.array(texts))
    assert counts.to_pylist() == [*map(len, expected)]
    encoded = encode_batches(
        [pa.record_batch({"text": texts})], tokenizer_json, end_id=2
    )
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [[*ids, 2] for ids in expected]


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_counts_tokens_for_every_row_without_shuffle(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS))
    expected = [
        (i, len((text or "").encode()), len(library_ids(text)))
        for i, text in EDGE_CASE_ROWS
    ]
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), str(tokenizer_file("word_bpe_49k.json")))


@settings(max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.integers(0, 99),
)
@example([(32, 1_024), (0, 1_024)], 0)
def test_simple8b_round_trips_any_slice(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.array(
        [i for bits, count in runs for i in rng.integers(2**bits, size=count)], "<u4"
    )
    packed = simple8b.pack_ids(ids)
    for start, stop in [(0, len(ids)), sorted(rng.integers(len(ids) + 1, size=2))]:
        assert (
            simple8b.unpack_ids(packed, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_simple8b_word_holds_selector_and_as_many_codes_as_fit():
    packed = simple8b.pack_ids(np.array([*[0] * 60, 20_000, 50_256, 1, 2], "<u4"))
    assert packed.words.tolist() == [
        2 << 60 | 2**60 - 1,
        12 << 60 | 3 << 45 | 2 << 30 | 20_001,
    ]
    assert packed.escapes.tolist() == [50_256] and packed.word_offsets.tolist() == [
        0,
        2,
    ]


def test_token_files_store_all_documents_in_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *[(1_000 - i, f"Text {i}") for i in range(200)]]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), str(tmp_path / "a b%20"), end_id=2)
    stored_rows = (
        read_token_files(spark, str(tmp_path / "a b%20")).orderBy("start").collect()
    )
    assert len(list(tmp_path.glob("*/*.s8b"))) == 3
    expected = Counter(
        (doc_id, ids_to_bytes([*library_ids(text), 2])) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None, None]
    end_offsets = np.cumsum([len(row.ids) // 4 for row in stored_rows])
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "Some text")])
    write_token_files(docs, str(tmp_path), end_id=2)
    (token_file,) = tmp_path.glob("*.s8b")
    (tmp_path / "tokens-000000-lost.s8b").write_bytes(token_file.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), end_id=2)
    token_file.write_bytes(token_file.read_bytes()[:-8])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def packed_lengths(lengths: list[int], max_padding: int) -> list[list[int]]:
    pieces = [Piece(0, 0, length, ids_to_bytes(range(length))) for length in lengths]
    windows = pack_best_fit(
        pieces, capacity=10, open_windows=2, max_padding=max_padding
    )
    return [[piece.length for piece in window.pieces] for window in windows]


def test_best_fit_picks_tightest_window_and_closes_fullest_when_none_fits():
    assert packed_lengths([5, 7, 2, 6, 4], max_padding=10) == [[7, 2], [6, 4], [5]]
    assert packed_lengths([5, 7, 6], max_padding=1) == [[7, 3], [5, 3]]


@pytest.mark.parametrize("max_padding", [2, 64])
def test_packs_each_token_exactly_once_without_gaps(spark, max_padding):
    rng = Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, " to" * rng.randrange(100)) for doc_id in range(100, 600)],
    ]
    options = {"capacity": 64, "open_windows": 4, "max_padding": max_padding}
    pieces = (
        pack_documents(documents(spark, rows), end_id=1, **options)
        .orderBy("offset")
        .collect()
    )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 64
    assert sum(64 - length > max_padding for length in sequence_lengths.values()) <= 1
    if max_padding == 64:
        assert all(piece.start % 64 == 0 for piece in pieces)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, ids_to_bytes([7])),
        (0, 0, 2, ids_to_bytes([5, 6])),
        (1, 0, 2, ids_to_bytes([8, 9])),
    ]
    pieces = create_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    expected = [
        (0, 3, ids_to_bytes([5, 6, 7, *[300] * 5])),
        (1, 2, ids_to_bytes([8, 9])),
    ]
    assert (
        collect_sorted_rows(build_padded_sequences(pieces, pad_id=300, capacity=8))
        == expected
    )
