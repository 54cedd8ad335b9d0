"""Score documents for toxicity and detect toxic spans with a linear-chain CRF."""

import re
from collections.abc import Iterator, Sequence
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from trendloom.llm.crf import ChainCrf, TaggedWords, fit_crf, extract_word_features
from trendloom.llm.sampling import MAX_SAMPLE_BYTES
from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import (
    sizes_to_offsets,
    batch_ranges,
    chunk_text,
    make_text_udf,
    find_true_runs,
)
from trendloom.llm.words import WordSplitter
from trendloom.operators.lineage import materialise_with_metrics

THRESHOLD = 0.3

# Limit the words per score so that small probabilities do not accumulate in long documents.
TOP_WORDS = 3

TRAINING_BATCH_CHARACTERS = 100_000
SCORING_SLICE_BYTES = 1 << 19
WORD_SEPARATOR = re.compile(r"[\W_]")

SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]
)
PREDICTION_TYPE = pa.struct([("score", pa.float64()), ("spans", pa.list_(SPAN_TYPE))])


def train_tagger(
    labelled: DataFrame, min_steps: int = 150, max_bytes: int = MAX_SAMPLE_BYTES
) -> ChainCrf:
    """Fit the CRF to ``(text, spans)`` rows; a word is toxic if it begins inside a span.

    ``spans`` is an array of structs with ``start`` and exclusive ``end`` in code points; null is
    treated as empty. For document-level labels, see ``toxic_cues.label_spans``. Rows are collected
    to the driver, so more than ``max_bytes`` of text raises ``ValueError``. Training runs one full
    epoch and keeps cycling until it reaches ``min_steps``. Empty input gives a model that tags
    nothing.
    """
    df = labelled.select(text_or_empty().alias("text"), "spans").where("text != ''")
    df, metrics = materialise_with_metrics(df, size=F.sum(octet_length("text")))
    if (metrics["size"] or 0) > max_bytes:
        raise ValueError(
            f"{metrics['size']} bytes of labelled text exceed {max_bytes}; sample them"
        )
    examples = sorted(
        df.withColumn("draw", xxhash64("text")).collect(), key=lambda r: r.draw
    )
    offsets = sizes_to_offsets([len(example.text) for example in examples])
    batches = [
        examples[a:b] for a, b in batch_ranges(offsets, TRAINING_BATCH_CHARACTERS)
    ]
    splitter = WordSplitter()
    n_steps = max(min_steps, len(batches))
    return fit_crf(
        _tag_words(batch, splitter) for batch in islice(cycle(batches), n_steps)
    )


def score_toxicity(documents: DataFrame, crf: ChainCrf) -> DataFrame:
    """Return ``(doc_id, score, spans)`` for each ``(doc_id, text)`` row, without a shuffle.

    ``score`` is the probability that any of the top three words is toxic (the noisy-OR of their
    marginals). ``spans`` are runs of words with marginals of at least :data:`THRESHOLD`, each with
    ``start`` and exclusive ``end`` in code points and its maximum ``probability``.

    Scores depend only on the text. Null texts and texts without words score 0, and long texts are
    not truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input gives an empty result.
    """
    predictions = documents.select(
        "doc_id", _predict_toxicity(documents, crf).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, crf: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, with all columns."""
    return documents.where(_predict_toxicity(documents, crf)["score"] < threshold)


def score_texts(
    texts: Sequence[str], crf: ChainCrf, splitter: WordSplitter
) -> list[tuple]:
    """Return a ``(score, spans)`` tuple for each text."""
    scores, starts, ends = map(
        np.concatenate, zip(*_score_words(" ".join(texts), crf, splitter))
    )
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    marginals = crf.marginals(scores, bounds)
    predictions = []
    for offset, (start, stop) in zip(text_starts, pairwise(bounds.tolist())):
        probs = marginals[start:stop]
        top_k = (
            probs
            if len(probs) <= TOP_WORDS
            else np.partition(probs, -TOP_WORDS)[-TOP_WORDS:]
        )
        score, spans = 1 - (1 - top_k).prod(), []
        if score >= THRESHOLD:
            runs = start + find_true_runs(probs >= THRESHOLD)
            spans = [
                (starts[a] - offset, ends[b - 1] - offset, marginals[a:b].max())
                for a, b in runs
            ]
        predictions.append((score, spans))
    return predictions


def _score_words(text: str, crf: ChainCrf, splitter: WordSplitter) -> Iterator[tuple]:
    """Yield word-level ``(scores, starts, ends)`` for each chunk, without retaining features."""
    offset = 0
    for chunk in chunk_text(text, WORD_SEPARATOR):
        words = splitter.split([chunk])
        starts = words.starts + offset
        yield crf.scores(extract_word_features(words)), starts, starts + words.lengths
        offset += len(chunk)


def _predict_toxicity(documents: DataFrame, crf: ChainCrf) -> Column:
    params_broadcast = documents.sparkSession.sparkContext.broadcast(vars(crf))

    def make_scorer():
        model = ChainCrf(**params_broadcast.value)
        splitter = WordSplitter()
        return lambda texts: pa.array(
            score_texts(texts.to_pylist(), model, splitter), PREDICTION_TYPE
        )

    return make_text_udf(
        make_scorer, from_arrow_type(PREDICTION_TYPE), SCORING_SLICE_BYTES
    )(text_or_empty())


def _tag_words(examples: Sequence[Row], splitter: WordSplitter) -> TaggedWords:
    words = splitter.split([example.text for example in examples])
    labels = np.zeros(len(words.starts), np.int64)
    for example, (start, stop) in zip(examples, pairwise(words.bounds)):
        for span in filter(None, example.spans or []):
            span_bounds = [span.start or 0, span.end or 0]
            start_word, stop_word = start + np.searchsorted(
                words.starts[start:stop], span_bounds
            )
            labels[start_word:stop_word] = 1
    return TaggedWords(extract_word_features(words), words.bounds, labels)
