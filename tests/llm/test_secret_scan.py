"""Tests for secret scanning. All keys and passwords are fake."""

import re
import string
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import create_df, get_physical_plan, get_sample_data_dir
from trendloom.llm.secret_scan import label_samples, scan_secrets, train_model
from trendloom.llm.tables import read_table

# Maps each secret kind to (pattern, capture group, minimum group length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "API_key",
        "secret=",
        "to\u212aen=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
    ],
    *[
        "AKIA",
        "AKIAEXAMPLE",
        "EXAMPLE",
        "0123abcd",
        "deadbeef",
        "f",
        "x.y-z",
        "\U0001f600",
        "é",
    ],
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        label_samples(read_table(spark, get_sample_data_dir("sf0.001"), "documents"))
    )


def test_rule_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(2_000)
    ]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        f"{LONG_TEXT} {'0123abcd' * 2} é" + " 1" * 9
    ]
    texts += ["é 0123abcd0123abcd" * 5_000, "a" * 100_000]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), model)
    rule_spans = [
        [s for s in row.spans if s.kind != "random"]
        for row in sorted(scanned_df.collect())
    ]
    assert rule_spans == [reference_spans(text or "") for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(REFERENCE_RULES)
    assert not re.search("Python|Exchange", get_physical_plan(scanned_df))


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    identifiers = (
        "getUserAccountSettings internationalisation MAX_CONNECTION_POOL_SIZE "
        "read_partition_header usr/local/share/documents release-notes-2024 AbstractHandlerFactory"
    ).split()
    texts = [f"é {token}." for token in keys + identifiers]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), model)
    spans_per_doc = [row.spans for row in sorted(scanned_df.collect())]
    assert sum(spans == [("random", 2, 34)] for spans in spans_per_doc[:200]) >= 190
    assert spans_per_doc[200:] == [[]] * len(identifiers)


def test_markov_chains_learn_from_provided_labels(spark):
    samples = [
        ("ab" * 200, True),
        ("cd" * 200, False),
        (None, True),
        ("", False),
        ("ef", None),
    ]
    model = train_model(create_df(spark, samples, "sample string, is_random boolean"))
    scanned_df = scan_secrets(
        documents(spark, [(1, "ababab cdcdcd efefef")]), model, min_length=6
    )
    assert scanned_df.first().spans == [("random", 0, 6)]
