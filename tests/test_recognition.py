"""Tests for broadcast and join-based gazetteer matching and for user-supplied NER models."""

import sys
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import create_df, get_physical_plan, collect_sorted_rows
from trendloom.recognition.gazetteer import MAX_BROADCAST_BYTES, gazetteer_recogniser
from trendloom.recognition.mentions import explode_mentions
from trendloom.recognition.models import (
    model_recogniser,
    with_text_deduplication,
    spacy_model,
)

ALPHABET = "ab .\n\U0001d400"
GAZETTEER_ENTRY = st.tuples(
    st.text(ALPHABET, max_size=4), st.sampled_from(["GPE", "ORG"])
)


def scan(text: str, entries: list[tuple[str, str]]) -> list[tuple]:
    """Find non-overlapping, leftmost-longest phrase matches at word boundaries by brute force."""
    matches, start = [], 0
    while start < len(text):
        candidates = [
            (-len(phrase), label, phrase)
            for phrase, label in entries
            if phrase
            and text.startswith(phrase, start)
            and not text[:start][-1:].isalnum()
            and not text[start + len(phrase) :][:1].isalnum()
        ]
        if candidates:
            _, label, phrase = min(candidates)
            matches.append((phrase, label, start))
        start += len(matches[-1][0]) if candidates else 1
    return matches


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)
@given(
    st.lists(GAZETTEER_ENTRY, min_size=25, unique=True),
    st.lists(st.text(ALPHABET, max_size=14), min_size=80, unique=True),
)
@example(
    [("Port Vel", "GPE"), ("Vel", "GPE"), ("Vel Courier", "ORG")],
    ["Port Vel Courier"] * 2,
)
@example([], ["anything", None])
@example(
    [("Vel", "GPE")], ["Vel\u0870", "Vel\U00031350", "\u0870Vel", "Vel_", "Vel\u00b2"]
)
def test_gazetteer_matches_brute_force_scan(spark, max_broadcast_bytes, entries, texts):
    recogniser = gazetteer_recogniser(
        create_df(spark, entries, "gazetteer"), max_broadcast_bytes
    )
    texts = [*texts, None]
    tagged_rows = recogniser(
        create_df(spark, [(text,) for text in texts], "body string"), "body"
    ).collect()
    assert len(tagged_rows) == len(texts)
    for row in tagged_rows:
        assert [tuple(match) for match in row.ner] == scan(row.body or "", entries)


def test_broadcast_gazetteer_evaluates_udf_once_without_shuffle(spark):
    recogniser = gazetteer_recogniser(create_df(spark, [("7", "ORG")], "gazetteer"))
    texts_df = spark.range(9).selectExpr("string(id) AS title")
    plan = get_physical_plan(explode_mentions(recogniser(texts_df, "title")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_recogniser_loads_once_per_task_and_skips_nulls(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda text: [[text.upper(), "ORG"]] * len(text)

    texts_df = create_df(
        spark, [("a",), ("bb",), ("",), (None,)] * 3, "body string"
    ).coalesce(1)
    tagged_df = model_recogniser(load_model)(texts_df, "body")
    expected = [("a", "A", "ORG")] * 3 + [("bb", "BB", "ORG")] * 6
    assert collect_sorted_rows(explode_mentions(tagged_df)) == expected
    assert load_count.value == 1


def test_spacy_adapter_with_stubbed_and_missing_package(monkeypatch):
    def load_stub_model(name):
        return lambda text: SimpleNamespace(
            ents=[SimpleNamespace(text=text, label_=name)]
        )

    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=load_stub_model))
    assert spacy_model("GPE")()("Vel") == [("Vel", "GPE")]
    monkeypatch.setitem(sys.modules, "spacy", None)
    with pytest.raises(RuntimeError, match="Install spaCy"):
        spacy_model("any")()


def test_deduplication_calls_model_once_per_distinct_text(spark):
    call_count = spark.sparkContext.accumulator(0)

    def model(text):
        call_count.add(1)
        return [(text, "ORG")]

    texts_df = create_df(
        spark, [("a",), ("b",), (None,)] * 6, "body string"
    ).repartition(6)
    tagged_df = with_text_deduplication(model_recogniser(lambda: model))(
        texts_df, "body"
    )
    assert collect_sorted_rows(tagged_df.select("body", "ner.text")) == sorted(
        [("a", ["a"]), ("b", ["b"]), (None, [])] * 6, key=repr
    )
    assert call_count.value == 2
