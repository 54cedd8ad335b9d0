"""A lightweight named-entity recogniser trained on the tags of a more expensive model.

Each token gets a BIO class: beginning, inside or outside an entity of some label. The classifier
is naive Bayes over the token, its neighbours and their letter case, so it generalises to unseen
entities. Training is a single grouped count. Feature hashing bounds the model at
``NUM_TEMPLATES * NUM_HASH_BUCKETS`` counts per class, regardless of the training set size.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from trendloom.recognition import (
    ARROW_MATCHES_TYPE,
    MATCHES_TYPE,
    Recogniser,
    empty_matches,
)
from trendloom.recognition.mentions import named_entity_tags
from trendloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TEMPLATES = 5
NUM_HASH_BUCKETS = 65_521
MAX_LABELS = 50
OUTSIDE, BEGINS, CONTINUES = "O", "B-", "I-"

# Matches a word or any other single character, including its leading whitespace.
TOKEN_PATTERN = r"\s*+(?:[\p{L}\p{M}\p{N}]++|\S)"
WHITESPACE = " \t\n\v\f\r"

# Token case categories; 0 is reserved for text boundaries.
LOWER, UPPER, MIXED, DIGITS, MARK = range(1, 6)


def train_tagger(tagged: DataFrame, path: str, max_labels: int = MAX_LABELS) -> None:
    """Train on titles and their ``ner`` lists, and save the model as a new table at ``path``.

    Each label adds about 5 MB to the broadcast model, so more than ``max_labels`` labels raise a
    ``ValueError`` before training starts.
    """
    num_labels = tagged.select(explode(named_entity_tags()["label"])).distinct().count()
    if num_labels > max_labels:
        raise ValueError(
            f"The titles have {num_labels} labels; max_labels is {max_labels}"
        )
    examples = tagged.dropna(subset=["title", "ner"]).select(
        _tokenise(col("title")).alias("tokens"), named_entity_tags().alias("names")
    )
    counts = examples.mapInArrow(
        _count_features, "token_class string, feature bigint, n bigint"
    )
    counts.groupBy("token_class", "feature").agg(F.sum("n").alias("n")).write.parquet(
        path
    )


def load_tagger(spark: SparkSession, path: str) -> Recogniser:
    """Load a saved model as a recogniser. Its matches have a ``start`` offset and never overlap."""
    counts = spark.read.parquet(path)
    classes = sorted(
        row.token_class for row in counts.select("token_class").distinct().collect()
    )
    if not classes:
        return lambda df, column: df.withColumn("ner", empty_matches())
    model = spark.sparkContext.broadcast(
        _estimate_log_probabilities(counts.toArrow(), classes)
    )

    @arrow_udf(MATCHES_TYPE)
    def tag(texts: pa.Array) -> pa.Array:
        priors, likelihoods = model.value
        predictions = sum(
            (likelihoods[feature] for feature in _extract_features(texts)), priors
        ).argmax(axis=1)
        token_classes = (classes[index] for index in predictions.tolist())
        entities = [
            _decode_entities(tokens, token_classes) for tokens in texts.to_pandas()
        ]
        return pa.array(entities, ARROW_MATCHES_TYPE)

    return lambda df, column: df.withColumn("ner", tag(_tokenise(col(column))))


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def _letter_case(word: str) -> int:
    if word.lower() == word.upper():
        return DIGITS if word.isdigit() else MARK
    return LOWER if word.islower() else UPPER if word.isupper() else MIXED


def _extract_features(texts: pa.ListArray) -> np.ndarray:
    """Return hashed feature indices for all tokens in a batch, with one row per template."""
    tokens = texts.flatten().dictionary_encode()
    text_ids = texts.value_parent_indices().to_numpy()
    vocabulary = [token.lstrip(WHITESPACE) for token in tokens.dictionary.to_pylist()]
    word_features = [
        (zlib.crc32(word.lower().encode()), _letter_case(word)) for word in vocabulary
    ]
    word, case = (
        np.array(word_features, np.int64).reshape(-1, 2)[tokens.indices.to_numpy()].T
    )

    def neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        in_same_text = np.roll(np.append(text_ids, -1), -offset)[:-1] == text_ids
        return np.roll(values, -offset) * in_same_text

    # Case is a weak signal in title-case or all-lowercase text, so encode the text's style too.
    has_capitals = np.bincount(text_ids, np.isin(case, (UPPER, MIXED))) > 0
    is_prose = np.bincount(text_ids, case == LOWER) > 1
    style = (has_capitals * (1 + is_prose))[text_ids]
    case_context = (
        1000 * style + 100 * neighbour(case, -1) + 10 * case + neighbour(case, 1)
    )
    templates = [
        word,
        neighbour(word, -1),
        neighbour(word, 1),
        10 * word + case,
        case_context,
    ]
    return (
        np.stack(templates) % NUM_HASH_BUCKETS
        + NUM_HASH_BUCKETS * np.arange(NUM_TEMPLATES)[:, None]
    )


def _align_labels(tokens: list[str], names: list[dict]) -> list[str]:
    """Return the BIO class of each token.

    Entity tags have no offsets, so each search starts at the end of the previous match.
    """
    text = "".join(tokens)
    token_ends = list(accumulate(map(len, tokens)))
    classes, match_end = [OUTSIDE] * len(tokens), 0
    for entity in names:
        entity_text = entity["text"].strip()
        start = text.find(entity_text, match_end)
        if entity_text and start >= 0:
            match_end = start + len(entity_text)
            first = bisect_right(token_ends, start)
            last = bisect_left(token_ends, match_end)
            classes[first] = BEGINS + entity["label"]
            classes[first + 1 : last + 1] = [CONTINUES + entity["label"]] * (
                last - first
            )
    return classes


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bio_sequences = map(
            _align_labels, batch["tokens"].to_pandas(), batch["names"].to_pandas()
        )
        classes = pa.array(
            [tag for sequence in bio_sequences for tag in sequence], pa.string()
        )
        for feature in _extract_features(batch["tokens"]):
            observations = pa.table({"token_class": classes, "feature": feature})
            groups = observations.group_by(observations.column_names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _estimate_log_probabilities(
    counts: pa.Table, classes: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return unnormalised class log priors and a features-by-classes log-likelihood matrix.

    Witten-Bell smoothing gives unseen values more probability in classes with many distinct values,
    so an out-of-vocabulary word is more likely than not to be part of an entity.
    """
    feature_counts = np.zeros(
        (NUM_TEMPLATES * NUM_HASH_BUCKETS, len(classes)), np.float32
    )
    class_indices = np.searchsorted(classes, counts["token_class"].to_numpy())
    feature_counts[counts["feature"].to_numpy(), class_indices] = counts["n"].to_numpy()
    feature_counts = feature_counts.reshape(
        NUM_TEMPLATES, NUM_HASH_BUCKETS, len(classes)
    )
    num_tokens = feature_counts.sum(axis=1, keepdims=True)
    num_distinct = (feature_counts > 0).sum(axis=1, keepdims=True, dtype=np.float32)
    likelihoods = np.log(
        (feature_counts + num_distinct / NUM_HASH_BUCKETS) / (num_tokens + num_distinct)
    )
    return np.log(num_tokens[0, 0]), likelihoods.reshape(-1, len(classes)).astype(
        np.float16
    )


def _decode_entities(
    tokens: list[str], classes: Iterator[str]
) -> list[tuple[str, str, int]]:
    """Decode one text's entities as ``(text, label, start)``, consuming one class per token."""
    entities, in_entity = [], False
    for token, end, token_class in zip(tokens, accumulate(map(len, tokens)), classes):
        if in_entity and token_class.startswith(CONTINUES):
            entities[-1] = (entities[-1][0] + token, *entities[-1][1:])
        elif token_class != OUTSIDE:
            word = token.lstrip(WHITESPACE)
            entities.append((word, token_class[len(BEGINS) :], end - len(word)))
        in_entity = token_class != OUTSIDE
    return entities
