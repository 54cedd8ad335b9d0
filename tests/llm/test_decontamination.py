"""Tests for decontamination: n-grams, word boundaries, offsets and multi-automaton benchmarks."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    collect_ids_and_texts,
)
from tests.support import create_df, get_physical_plan
from trendloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEMS = [
    (9, "a b c d e f g h i j k l"),
    (10, "C, d; e f g h i j k l"),
    (10, "Café au lait"),
    (None, "nameless item"),
    (11, None),
    (12, "?!"),
]

# Maps each text to its expected matching passages and benchmark item ids.
CASES = {
    "\U0001f600 -- A b,c\nD e f g h i J! x": (["A b,c\nD e f g h i J"], ["9"]),
    "a b c d e f g h i j k l": (["a b c d e f g h i j k l"], ["10", "9"]),
    "a b c d e f g h i": ([], []),
    "café_AU-lait, then café au lait": (["café_AU-lait", "café au lait"], ["10"]),
    "CAFÉ au lait, décafé au lait, café au laits, café\u00a0au lait": ([], []),
    f"{LONG_TEXT} Nameless item": (["Nameless item"], []),
}


@pytest.mark.parametrize(
    "options", [{}, {"max_window_bytes": 40}], ids=["one", "several"]
)
def test_passage_offsets_refer_to_original_text(spark, options):
    texts = list(CASES)
    benchmark = create_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    docs = documents(spark, enumerate(texts))
    results = sorted(find_contamination(docs, benchmark, **options).collect())
    for text, row in zip(texts, results, strict=True):
        assert ([text[p.start : p.end] for p in row.passages], row.item_ids) == CASES[
            text
        ]
    expected_counts = [(12, 10), (12, 12), (9, 0), (7, 6), (11, 0), (60_002, 2)]
    assert [(row.n_words, row.n_hit) for row in results] == expected_counts


def test_matches_benchmark_fields_independently_in_one_scan(spark):
    benchmark = create_df(
        spark, [("q", "Who wrote it?", "Ann Vel")], "item_id string, q string, a string"
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (50, "By ANN VEL."), (51, "So who wrote it")]
    )
    clean_df = drop_contaminated(docs, benchmark, fields=["q", "a"])
    assert collect_ids_and_texts(clean_df) == Counter(EDGE_CASE_ROWS)
    plan = get_physical_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), create_df(spark, [], SCHEMAS["benchmark"])
    )
    assert collect_ids_and_texts(clean_df) == Counter(EDGE_CASE_ROWS)
