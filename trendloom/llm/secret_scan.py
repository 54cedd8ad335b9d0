"""Detect credentials in text using only Spark SQL expressions.

Regex rules match well-known secret formats. Other secrets are detected with two character-level
Markov chains, one trained on random strings and one on ordinary identifiers: a long token is
reported if it is more likely under the random chain.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    right,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from trendloom.llm.sampling import sample_ids, select_texts_by_id
from trendloom.llm.spans import bind, match_spans
from trendloom.llm.tables import text_or_empty
from trendloom.operators.lineage import with_pushdown_barrier

# Regex rules: assignments to credential-like names, cloud access key ids and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
RULES = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}

RANDOM_KIND = "random"
SECRET_KINDS = [*RULES, RANDOM_KIND]

CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *"+/_-",
]
CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in CHARACTER_CLASSES
    for character in char_class
}
ALPHABET = "".join(CLASS_BY_CHARACTER)
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# Interpolation weight of the character-class model in each transition probability. It prevents
# bigrams unseen in the training samples from being scored as random.
CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """log P(b | a, random) - log P(b | a, ordinary) for all characters a, b of :data:`ALPHABET`."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition.

        ``token`` must consist of two or more characters from :data:`ALPHABET`.
        """
        log_ratios = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )
        return total / (length(token) - 1)


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row, in one pass without a shuffle.

    ``spans`` is an ``array<struct<kind, start, end>>`` of detected secrets, sorted by start and
    then in :data:`SECRET_KINDS` order. Offsets are in code points, and ``end`` is exclusive. A
    rule's span covers its full match. A ``random`` span is a token of at least ``min_length``
    characters whose score exceeds ``threshold``. Only spans of different kinds can overlap.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are preserved, extra columns are ignored, and empty input returns an empty result.
    """
    patterns = {**RULES, RANDOM_KIND: f"[{TOKEN_CHARACTERS}]{{{max(min_length, 2)},}}"}
    match_filters = {
        "assign": lambda m: length(regexp_extract(m, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
        RANDOM_KIND: lambda m: model.score(m) > threshold,
    }

    def find_spans(kind: str) -> Column:
        spans = match_spans(col("text"), patterns[kind])
        if kind in match_filters:
            spans = F.filter(spans, lambda span: match_filters[kind](span["match"]))
        rank = lit(SECRET_KINDS.index(kind)).alias("rank")
        return transform(spans, lambda span: struct(span["start"], rank, span["end"]))

    def resolve_kind(span: Column) -> Column:
        return struct(
            lit(SECRET_KINDS)[span["rank"]].alias("kind"), span["start"], span["end"]
        )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    spans = transform(sort_array(concat(*map(find_spans, SECRET_KINDS))), resolve_kind)
    return with_pushdown_barrier(texts, spans=spans).select("doc_id", "spans")


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains to ``(sample string, is_random boolean)`` rows; null ones are skipped.

    Spark counts the transitions. Only the two tables of counts, of fixed size, are collected.
    """
    tokens = regexp_extract_all("sample", lit(f"[{TOKEN_CHARACTERS}]{{2,}}"), 0)
    transitions = samples.select("is_random", explode(tokens).alias("token")).select(
        "is_random", explode(_encode_transitions(col("token"))).alias("step")
    )
    bigrams = list(product(ALPHABET, repeat=2))
    counts = {True: Counter(), False: Counter()}
    for is_random, index, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigrams[index]] = count
    random_probs = _estimate_transition_probabilities(counts[True])
    ordinary_probs = _estimate_transition_probabilities(counts[False])
    return RandomnessModel(
        tuple(
            round(math.log(random_probs[bigram] / ordinary_probs[bigram]), 3)
            for bigram in bigrams
        )
    )


def label_samples(documents: DataFrame, max_documents: int = 300) -> DataFrame:
    """Generate labelled training samples from at most ``max_documents`` unlabelled documents.

    Ordinary samples are phrases from the corpus formatted in common identifier styles. Random
    samples are digests of those phrases in common key encodings.
    """
    texts = select_texts_by_id(
        documents, "doc_id", "text", sample_ids(documents, "doc_id", max_documents)
    )
    phrase_matches = regexp_extract_all(
        "text", lit("[A-Za-z]{1,20}(?: [A-Za-z]{1,20}){1,3}"), 0
    )
    phrases = texts.select(explode(phrase_matches).alias("phrase")).distinct()

    words = lower("phrase")
    number = pmod(F.hash("phrase"), lit(30_000)).cast("string")
    pascal_case = translate(initcap(words), " ", "")
    ordinary_variants = [
        pascal_case,
        concat(left(words, lit(1)), substr(pascal_case, lit(2))),
        upper(translate(words, " ", "_")),
        *[translate(words, " ", separator) for separator in ("", "_", "-", "/")],
        *[
            translate(concat_ws(" ", words, number), " ", separator)
            for separator in "_-"
        ],
        translate(concat_ws(" ", number, right(number, lit(2)), words), " ", "/"),
    ]
    digest = sha1("phrase")
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    random_variants = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def choose_sample(variants: list[Column], is_random: bool) -> Column:
        sample = array(*variants)[pmod(xxhash64("phrase"), lit(len(variants)))]
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return phrases.select(
        inline(
            array(
                choose_sample(ordinary_variants, False),
                choose_sample(random_variants, True),
            )
        )
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram in ``token`` as its index among all :data:`ALPHABET` bigrams."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(
            next_codes,
            lambda code, prev_index: codes[prev_index] * len(ALPHABET) + code,
        )

    codes = transform(split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1)
    return bind(codes, encode_bigrams)


def _estimate_transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate P(b | a) by interpolating smoothed character and character-class Markov chains."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (a, b), count in counts.items():
        char_totals[a] += count
        class_totals[CLASS_BY_CHARACTER[a]] += count
        class_pair_counts[CLASS_BY_CHARACTER[a], CLASS_BY_CHARACTER[b]] += count

    def estimate_probability(a: str, b: str) -> float:
        count_per_char = class_pair_counts[
            CLASS_BY_CHARACTER[a], CLASS_BY_CHARACTER[b]
        ] / len(CLASS_BY_CHARACTER[b])
        class_prob = (count_per_char + 1) / (
            class_totals[CLASS_BY_CHARACTER[a]] + len(ALPHABET)
        )
        char_prob = (counts[a, b] + len(ALPHABET) * class_prob) / (
            char_totals[a] + len(ALPHABET)
        )
        return CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob

    return {
        bigram: estimate_probability(*bigram) for bigram in product(ALPHABET, repeat=2)
    }
