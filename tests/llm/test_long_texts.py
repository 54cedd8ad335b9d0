"""Tests that chunking long texts limits memory use without changing results."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT
from trendloom.llm import crf, texts
from trendloom.llm.decontamination import NgramMatcher
from trendloom.llm.simhash import fingerprint
from trendloom.llm.toxicity import WORD_SEPARATOR, score_texts
from trendloom.llm.words import WordSplitter


@pytest.fixture(scope="module")
def operators():
    rng = np.random.default_rng(2)
    splitter = WordSplitter()
    weights = rng.normal(0, 1, 1 << crf.FEATURE_BITS)
    tagger = crf.ChainCrf(weights, bias=-4.0, transitions=rng.normal(0, 1, (2, 2)))
    matcher = NgramMatcher({"a b": ["1"], "b é a": ["2", None], "w1 w4": ["3"]})

    def score_toxicity(batch: list[str]) -> list[float]:
        results = score_texts(batch, tagger, splitter)
        return [
            round(value, 9)
            for score, spans in results
            for value in [score, *np.ravel(spans)]
        ]

    return {
        "toxicity": score_toxicity,
        "fingerprints": lambda batch: [fingerprint(text.encode()) for text in batch],
        "contamination": lambda batch: matcher.scan(pa.array(batch)).to_pylist(),
    }


@pytest.mark.parametrize("length", [1, 5, 40])
@pytest.mark.parametrize("name", ["toxicity", "fingerprints", "contamination"])
def test_results_are_independent_of_chunk_boundaries(
    operators, monkeypatch, name, length
):
    rng = Random(1)
    fragments = ["a ", "B ", "é ", "ab", "\n", " ", "-", "\U0001f600", "word" * 12]
    batch = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    expected = operators[name](batch)
    monkeypatch.setattr(texts, "STRETCH_LENGTH", length)
    monkeypatch.setattr(crf, "WORDS_PER_SCAN", length)
    assert operators[name](batch) == expected


@pytest.mark.parametrize(
    ("name", "times_its_size"),
    [("toxicity", 25), ("fingerprints", 5), ("contamination", 12)],
)
def test_peak_memory_is_a_small_multiple_of_text_size(operators, name, times_its_size):
    text = " ".join([LONG_TEXT] * 8)
    # Warm up first so that lazy imports are excluded from the memory measurement.
    operators[name](["w1 w4"])
    tracemalloc.start()
    try:
        operators[name]([text])
        assert tracemalloc.get_traced_memory()[1] < times_its_size * len(text)
    finally:
        tracemalloc.stop()


def test_chunk_boundaries_do_not_split_tagger_words():
    letters = "".join(map(chr, np.flatnonzero(WordSplitter().letter_hashes)))
    assert not WORD_SEPARATOR.search(letters)
