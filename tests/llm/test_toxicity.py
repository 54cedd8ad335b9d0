"""Test the CRF against brute force and the tagger on held-out documents. Insults are synthetic."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    write_corpus,
)
from tests.support import create_df, get_physical_plan, get_sample_data_dir
from trendloom.llm import queries
from trendloom.llm.crf import ChainCrf, TaggedWords
from trendloom.llm.tables import read_table
from trendloom.llm.toxic_cues import Candidate, select_cues
from trendloom.llm.toxicity import drop_toxic, score_toxicity, train_tagger

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(
        rng.normal(0, 2, 50), bias=-0.5, transitions=rng.normal(0, 1, (2, 2))
    )
    bounds = np.cumsum([0, *rng.integers(0, 9, size=80)])
    features = rng.integers(50, size=(2, bounds[-1]))
    tags = rng.integers(2, size=bounds[-1])
    marginals = []
    expected_transition_grads = np.zeros((2, 2))
    for start, stop in pairwise(bounds):
        scores = crf.weights[features[:, start:stop]].sum(axis=0) + crf.bias
        tag_sequences = np.array(list(product((0, 1), repeat=stop - start)), int)
        pairs = tag_sequences[:, :-1], tag_sequences[:, 1:]
        potentials = np.exp(tag_sequences @ scores + crf.transitions[pairs].sum(axis=1))
        marginals.extend(potentials @ tag_sequences / potentials.sum())
        np.add.at(
            expected_transition_grads, pairs, potentials[:, None] / potentials.sum()
        )
        np.add.at(
            expected_transition_grads, (tags[start:stop][:-1], tags[start:stop][1:]), -1
        )
    word_grads, transition_grads = crf.gradients(TaggedWords(features, bounds, tags))
    assert crf.marginals(crf.scores(features), bounds) == pytest.approx(marginals)
    assert word_grads == pytest.approx(marginals - tags)
    assert transition_grads == pytest.approx(expected_transition_grads)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    rows = [(None, None), ("", []), ("no spans", None)]
    for i in range(200):
        prefix = " ".join(
            rng.choices("you are a very kind and good old friend".split(), k=8)
        )
        span = {"start": len(prefix) + 1, "end": len(prefix) + 13}
        rows.append(
            (f"{prefix} vile snargle today", [span]) if i % 4 == 0 else (prefix, [])
        )
    return train_tagger(create_df(spark, rows, LABELLED_SCHEMA))


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    texts = [
        "İ \U0001f600 you VILE, Snargle! a good friend, vile snargle",
        f"{LONG_TEXT} vile snargle",
    ]
    scored = sorted(
        score_toxicity(documents(spark, enumerate(texts)), tagger).collect()
    )
    span_texts = [
        [text[s.start : s.end] for s in row.spans] for text, row in zip(texts, scored)
    ]
    assert span_texts == [["VILE, Snargle", "vile snargle"], ["vile snargle"]]
    assert all(0.9 < row.score <= 1 for row in scored)


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, tagger):
    filtered_df = drop_toxic(
        documents(spark, [*EDGE_CASE_ROWS, (7, "you vile snargle")]), tagger
    )
    assert collect_ids_and_texts(filtered_df) == Counter(EDGE_CASE_ROWS)
    assert "Exchange" not in get_physical_plan(filtered_df)
    rows_without_words = score_toxicity(
        documents(spark, EDGE_CASE_ROWS[:3]), tagger
    ).collect()
    assert [row[1:] for row in rows_without_words] == [(0.0, [])] * 3


def test_training_rejects_text_over_max_bytes(spark):
    with pytest.raises(ValueError, match="sample them"):
        train_tagger(
            create_df(spark, [("some text", [])], LABELLED_SCHEMA), max_bytes=5
        )


def test_select_cues_limits_incidental_words_from_near_duplicates():
    insult = Candidate("vile$", range(100), 0)
    incidental = [Candidate(f"word{i}$", range(12), 0) for i in range(50)]
    cues = select_cues([insult, insult._replace(cue="vil"), *incidental])
    assert cues[0] == "vile$" and "vil" not in cues and len(cues) <= 4


def test_held_out_f1_exceeds_threshold(spark):
    data_dir = get_sample_data_dir("sf0.1")
    eval_df = queries.toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = Counter(
        map(tuple, eval_df.filter("held_out").select("toxic", "predicted").collect())
    )
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + counts[0, 1] + counts[1, 0]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_dir = write_corpus(
        spark,
        tmp_path,
        documents=read_table(spark, data_dir, "documents"),
        labels=read_table(spark, data_dir, "labels").withColumn("toxic", flipped),
    )
    first, second = (
        queries.train_toxicity_tagger(spark, path) for path in (data_dir, flipped_dir)
    )
    assert first.weights.any() and np.array_equal(first.weights, second.weights)
