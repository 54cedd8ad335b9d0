"""Tests for HTML block parsing, LSTM gradients and labelling unseen pages (all synthetic)."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import LONG_TEXT, SCHEMAS
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)
from trendloom.llm import lstm
from trendloom.llm.html_blocks import extract_text_blocks
from trendloom.llm.html_extraction import extract_main_text, train_labeller
from trendloom.llm.tables import read_table

ARTICLE_BLOCKS = [
    "Harbour reopens",
    "The harbour of Vel opened again on Monday, after a winter in which storms had closed it.",
    "Boats came in all morning, and the market sold out before noon for the first time in years.",
]
ARTICLE_HTML = (
    f"<h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}</p><p>{ARTICLE_BLOCKS[2]}</p>"
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>World</a><li><a href=/b>Sport</a></ul>"
)
COMMENT_HTML = "<p>I grew up there and I am so glad to read this, thank you for writing about it.</p>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Daily Vel</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
        f"<aside>{COMMENT_HTML}</aside><section id=comments><article>{COMMENT_HTML}</article></section>"
        "</article><form><p>Get our letter</p><button>Go</button></form></main><footer>Bye</footer>"
    ),
    "classes": (
        f"<body class=has-sidebar><div class=cookieBanner>{COMMENT_HTML}</div><div id=menu>{NAV_LINKS_HTML}</div>"
        f"<div class='post with-sidebar'>{ARTICLE_HTML}<div class=ad-box>{COMMENT_HTML}</div></div>"
        f"<div class=sidebar>{COMMENT_HTML}</div><div style='display: none'>{COMMENT_HTML}</div>"
    ),
    "bare": (
        f"<html><body><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Comments</h3><div><div>Ann"
        f"</div>{COMMENT_HTML}<a href=#>Reply</a></div></div><div>Copyright. All rights reserved.</div>"
    ),
}


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<P>one <b>bo</b>ld\n\t word<p>two<BR/>three",
            ["one bold word", "two", "three"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy",
            ["<p> &amp; é\U0001f600 ©"],
        ),
        (
            "<title>t</title><script>a='</p>'</script>x<style>p{}</style><!-- <p>y -->z",
            ["xz"],
        ),
        ("<div title='a>b' x=it's>1 < 2</div></div></span>3", ["1 < 2", "3"]),
        ("<p>cut<a href='off", ["cut"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 9_000 + ";", ["\ufffd"]),
        ("<div>" * 30_000 + "deep" + "</p>" * 30_000 + "<a " * 30_000, ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_leaf_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(1)
    weights = {
        name: 3 * w.astype(float) for name, w in lstm.init_weights(4, rng, 3, 2).items()
    }
    sequences = lstm.Sequences(rng.normal(size=(9, 4)), np.array([2, 0, 4, 1, 2]))
    labels = rng.integers(2, size=9)

    def forward(weights: dict, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return lstm.compute_logits(weights, lstm.embed(weights, features), lengths)

    def compute_loss(overrides: dict) -> float:
        logits = forward({**weights, **overrides}, *sequences)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.gradients(weights, sequences, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)
    unbatched_logits = forward(weights, sequences.features[2:6], np.array([4]))
    assert forward(weights, *sequences)[2:6] == pytest.approx(unbatched_logits)


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(read_table(spark, get_sample_data_dir("sf0.001"), "pages"))


def test_extracts_articles_from_unseen_sample_pages(spark, labeller):
    pages = read_table(spark, get_sample_data_dir("sf0.1"), "pages")
    expected = {}
    for page in pages.collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1].replace(
            "<b>", ""
        )
        lines = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        expected[page.page_id] = "\n".join(filter(None, lines))
    extracted_df = extract_main_text(pages, labeller)
    assert dict(extracted_df.select("page_id", "text").collect()) == expected
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_extracts_articles_from_unseen_layouts(spark, labeller):
    pages = create_df(
        spark, [(0, *layout) for layout in LAYOUTS.items()], SCHEMAS["pages"]
    )
    actual = dict(extract_main_text(pages, labeller).select("url", "text").collect())
    assert actual == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE_BLOCKS))


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"Paragraph {i} of many." for i in range(5_000)]
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        *[(2, "u", f"<nav>{NAV_LINKS_HTML}</nav>", "")] * 2,
        (
            3,
            None,
            f"<article><p>{LONG_TEXT}<p>日本語</article>",
            f"{LONG_TEXT}\n日本語",
        ),
        (3, "u", f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs)),
    ]
    pages = create_df(spark, cases, SCHEMAS["pages"]).withColumn("text", lit("clashes"))
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert Counter(collect_sorted_rows(extract_main_text(pages, labeller))) == expected
