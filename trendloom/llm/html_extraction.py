"""Extract the main text of web pages with a recurrent block labeller.

Each page is represented as a sequence of leaf blocks. A bidirectional LSTM classifies each block
from its tag path and hashed words, using the whole page as context. Based on Leonhardt et al.,
"Boilerplate removal using a neural sequence labeling model" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendloom.llm.html_blocks import PATH_BITS, Block, feature_bit, extract_text_blocks
from trendloom.llm.lstm import (
    Sequences,
    Weights,
    embed,
    fit,
    init_weights,
    compute_logits,
)
from trendloom.llm.page_layouts import generate_random_page
from trendloom.llm.sampling import sample_ids, select_texts_by_id
from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import sizes_to_offsets, make_text_udf
from trendloom.llm.words import WordSplitter

WORD_BITS = 7
NUM_NUMERIC_FEATURES = 9
NUM_FEATURES = NUM_NUMERIC_FEATURES + PATH_BITS + 2**WORD_BITS

# Smoothing term added to each block's word count, so a single word cannot dominate its features.
PADDING_WORDS = 4

# Oversampling factor for real pages relative to synthetic layouts.
SAMPLE_WEIGHT = 3

PAGES_PER_STEP = 24
TRAINING_BLOCKS = 64
BLOCKS_PER_EMBEDDING = 2048
SLICE_BYTES = 1 << 20

LabelledPage = tuple[Sequence[Block], Sequence[bool]]


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, without a shuffle.

    ``text`` contains the blocks classified as main content, one per line in document order, with
    entities decoded and whitespace collapsed. ``<br>`` ends a block. ``text`` is empty for null or
    empty HTML and for pages without main content. Long, deeply nested and malformed pages are
    parsed in full. Duplicate rows and null ids or URLs are preserved, other columns are ignored,
    and empty input produces an empty result.
    """

    def make_extractor():
        splitter = WordSplitter()
        return lambda html: pa.array(
            predict_main_texts(html.to_pylist(), labeller, splitter), pa.string()
        )

    text = make_text_udf(make_extractor, "string", SLICE_BYTES)(text_or_empty("html"))
    return pages.select("page_id", "url", text.alias("text"))


def train_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    num_layouts: int = 2000,
    steps: int = 500,
    seed: int = 0,
) -> Weights:
    """Train a labeller on an unlabelled crawl, sampling at most ``max_pages`` pages and 32 MB.

    Sampled pages with an ``<article>`` are weakly labelled from their markup. Another
    ``num_layouts`` synthetic pages are built from the sample's words to cover markup it lacks.
    """
    sample = select_texts_by_id(
        pages, "page_id", "html", sample_ids(pages, "page_id", max_pages)
    )
    parsed = [extract_text_blocks(row.text) for row in sorted(sample.collect())]
    labelled = [
        (
            blocks[start : start + TRAINING_BLOCKS],
            labels[start : start + TRAINING_BLOCKS],
        )
        for blocks in parsed
        if any(labels := [b.path.in_article and not b.path.in_chrome for b in blocks])
        for start in range(0, len(blocks), TRAINING_BLOCKS)
    ]
    words = [
        word for block in chain.from_iterable(parsed) for word in block.text.split()
    ]
    # Add placeholder words so that synthetic pages have text even if the sample is empty.
    words, rng = words + [f"word{i}" for i in range(200)], Random(seed)
    labelled = rng.sample(labelled, min(len(labelled), max_pages)) * SAMPLE_WEIGHT
    return fit_labeller(
        labelled + [generate_random_page(words, rng) for _ in range(num_layouts)],
        steps,
        seed,
    )


def fit_labeller(
    labelled: Sequence[LabelledPage], steps: int = 500, seed: int = 0
) -> Weights:
    """Fit the LSTM (about 70 kB of weights) on pages with per-block main content labels."""
    rng = np.random.default_rng(seed)
    splitter = WordSplitter()
    vectors = [
        vectorise_blocks(blocks, splitter).astype(np.float16) for blocks, _ in labelled
    ]

    def generate_batches() -> Iterator[tuple[Sequences, np.ndarray]]:
        while True:
            indices = rng.integers(len(labelled), size=PAGES_PER_STEP)
            features = np.concatenate([vectors[i] for i in indices], dtype=np.float32)
            labels = [labelled[i][1] for i in indices]
            yield Sequences(features, np.array([*map(len, labels)])), np.concatenate(
                labels
            )

    return fit(init_weights(NUM_FEATURES, rng), generate_batches(), steps)


def predict_main_texts(
    pages: Sequence[str], labeller: Weights, splitter: WordSplitter
) -> list[str]:
    """Return the predicted main text of each HTML page."""
    parsed = [extract_text_blocks(html) for html in pages]
    lengths = np.array([*map(len, parsed)], np.int64)
    blocks = [*chain.from_iterable(parsed)]
    # Embed in batches to bound the memory used by wide feature vectors, regardless of page size.
    embeddings = [
        embed(
            labeller,
            vectorise_blocks(blocks[start : start + BLOCKS_PER_EMBEDDING], splitter),
        )
        for start in range(0, len(blocks) + 1, BLOCKS_PER_EMBEDDING)
    ]
    logits = compute_logits(labeller, np.concatenate(embeddings), lengths)
    is_main = np.split(logits > 0, sizes_to_offsets(lengths)[1:])
    return ["\n".join(b.text for b in compress(*page)) for page in zip(parsed, is_main)]


def vectorise_blocks(blocks: Sequence[Block], splitter: WordSplitter) -> np.ndarray:
    """Return a vector per block: numeric features, hashed tag path and hashed term frequencies."""
    words = splitter.split([block.text for block in blocks])
    counts = np.diff(words.bounds)
    flat_indices = np.repeat(
        np.arange(len(blocks)) << WORD_BITS, counts
    ) + words.buckets(WORD_BITS)
    word_weights = np.repeat(1 / (counts + PADDING_WORDS), counts)
    term_frequencies = np.bincount(flat_indices, word_weights, len(blocks) << WORD_BITS)

    paths = b"".join(
        (block.path.bits | feature_bit(f"<{block.path.tag}")).to_bytes(PATH_BITS // 8)
        for block in blocks
    )
    # The leading constant is the bias term.
    flags = [
        (1, b.link_share, b.path.in_article, b.path.in_content, b.path.in_chrome)
        for b in blocks
    ]
    sizes = [(len(b.text) / 40, b.path.depth / 4, b.closed, b.opened) for b in blocks]
    columns = [
        np.reshape(flags, (-1, 5)) * [1, 2, 2, 2, 4],
        np.log1p(np.reshape(sizes, (-1, 4))).clip(max=[3, 1.5, 2, 2]),
        np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, PATH_BITS)
        * np.float32(0.5),
        term_frequencies.reshape(-1, 2**WORD_BITS),
    ]
    return np.concatenate(columns, axis=1, dtype=np.float32)
