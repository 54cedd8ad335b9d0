"""Entity recognition using a gazetteer of ``(phrase, label)`` rows.

Phrases must match exactly, with no letter or digit immediately before or after. Matching is
leftmost-longest and non-overlapping. A phrase with several labels uses the one that sorts first.
Each match includes its ``start``, a zero-based offset in code points.

A gazetteer of moderate size is broadcast and matched map-side, without a shuffle. Join-based
matching supports a gazetteer of any size and gives the same result.
"""

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    try_element_at,
    when,
)

from trendloom.functions.keys import surrogate_key
from trendloom.functions.text import is_non_empty
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.recognition import (
    ARROW_MATCHES_TYPE,
    MATCHES_TYPE,
    Recogniser,
    empty_matches,
)
from trendloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Limit on the total size of phrases and labels; keeps the automaton near 100 MB per Python worker.
MAX_BROADCAST_BYTES = 3_000_000

# A token is an alphanumeric sequence or any other single character. Both matchers use Python's
# definition of alphanumeric (``str.isalnum``), because the JVM's Unicode version may differ.
TOKEN = re.compile(r"[^\W_]++|.", re.DOTALL)


def labelled_phrases(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate valid entries by ``phrase``, keeping the ``label`` that sorts first."""
    return (
        _valid_entries(gazetteer).groupBy("phrase").agg(F.min("label").alias("label"))
    )


def gazetteer_recogniser(
    gazetteer: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Recogniser:
    """Build a broadcast or join-based recogniser, depending on the size of ``gazetteer``."""
    entries = _valid_entries(gazetteer)
    size_bytes = entries.agg(
        F.sum(octet_length("phrase") + octet_length("label"))
    ).first()[0]
    if size_bytes is None:
        return lambda df, column: df.withColumn("ner", empty_matches())
    if size_bytes <= max_broadcast_bytes:
        return _broadcast_recogniser(entries)
    return lambda df, column: _match_by_join(df, column, labelled_phrases(gazetteer))


def _valid_entries(gazetteer: DataFrame) -> DataFrame:
    is_valid = is_non_empty(col("phrase")) & col("label").isNotNull()
    return gazetteer.filter(is_valid).select("phrase", "label")


def _broadcast_recogniser(entries: DataFrame) -> Recogniser:
    local_entries = entries.toArrow().to_pydict()
    automaton = ahocorasick.Automaton()
    for phrase, label in sorted(zip(local_entries["phrase"], local_entries["label"])):
        if phrase not in automaton:
            automaton.add_word(phrase, (phrase, label))
    automaton.make_automaton()
    broadcast_automaton = entries.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf(MATCHES_TYPE)
    def match_phrases(texts: pa.Array) -> pa.Array:
        matcher = broadcast_automaton.value
        encoded = texts.fill_null("").dictionary_encode()
        matches = [
            _match_text(text, matcher) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(matches, ARROW_MATCHES_TYPE).take(encoded.indices)

    return lambda df, column: df.withColumn("ner", match_phrases(column))


def _match_text(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, str, int]]:
    candidates = []
    for last_index, (phrase, label) in automaton.iter(text):
        start = last_index + 1 - len(phrase)
        end = last_index + 1
        if not (
            text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
        ):
            candidates.append((start, -end, phrase, label))
    matches, previous_end = [], 0
    for start, _, phrase, label in sorted(candidates):
        if start >= previous_end:
            matches.append((phrase, label, start))
            previous_end = start + len(phrase)
    return matches


def _match_by_join(df: DataFrame, column: str, phrases: DataFrame) -> DataFrame:
    """Match each distinct text once by joining its token n-grams to the phrases."""
    keyed = df.withColumn("text_id", surrogate_key(col(column)))
    texts = keyed.select("text_id", col(column).alias("content")).dropna().distinct()
    ngram_sizes = phrases.select(F.size(_tokenize("phrase"))).distinct().collect()
    spans = _whole_word_spans(texts, sorted(size for (size,) in ngram_sizes))
    candidate = struct(
        "start", (-length("phrase")).alias("shortness"), "phrase", "label"
    )
    matches = (
        lookup_join(spans, phrases, ["phrase"])
        .groupBy("text_id")
        .agg(_drop_overlaps(sort_array(collect_list(candidate))).alias("ner"))
    )
    tagged = salted_join(keyed.drop("ner"), matches, ["text_id"], "left").drop(
        "text_id"
    )
    return tagged.withColumn("ner", coalesce("ner", empty_matches()))


def _tokenize(column: str) -> Column:
    @arrow_udf("array<struct<token: string, is_word: boolean>>")
    def split_tokens(texts: pa.Array) -> pa.Array:
        tokens = [
            [(t, t.isalnum()) for t in TOKEN.findall(text)]
            for text in texts.to_pylist()
        ]
        return pa.array(
            tokens, pa.list_(pa.struct({"token": pa.string(), "is_word": pa.bool_()}))
        )

    return split_tokens(column)


def _whole_word_spans(texts: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Return the ``phrase`` and ``start`` of each token n-gram with no adjacent word token."""
    text_window = Window.partitionBy("text_id").orderBy("place")
    lookahead_window = text_window.rowsBetween(0, max(ngram_sizes))
    tokens = (
        texts.withColumn("tokens", _tokenize("content"))
        .select("text_id", posexplode_outer("tokens").alias("place", "token"))
        .select("text_id", "place", "token.*")
    )
    span_starts = tokens.select(
        "text_id",
        (F.sum(length("token")).over(text_window) - length("token"))
        .cast("int")
        .alias("start"),
        lag("is_word", 1, False).over(text_window).alias("after_word"),
        collect_list("token").over(lookahead_window).alias("tokens"),
        collect_list("is_word").over(lookahead_window).alias("are_words"),
    ).filter(~col("after_word"))
    size = col("size")
    return (
        span_starts.withColumn("size", explode(lit(ngram_sizes)))
        .filter((size <= F.size("tokens")) & ~get("are_words", size).eqNullSafe(True))
        .select(
            "text_id",
            "start",
            array_join(F.slice("tokens", 1, size), "").alias("phrase"),
        )
    )


def _drop_overlaps(candidates: Column) -> Column:
    """Greedily select non-overlapping matches from one text's sorted candidates."""

    def append_if_no_overlap(acc: Column, candidate: Column) -> Column:
        previous_match = try_element_at(acc, lit(-1))
        overlaps = candidate["start"] < previous_match["start"] + length(
            previous_match["text"]
        )
        match = struct(
            candidate["phrase"].alias("text"),
            candidate["label"].alias("label"),
            candidate["start"].alias("start"),
        )
        return when(overlaps, acc).otherwise(array_append(acc, match))

    return aggregate(candidates, empty_matches(), append_if_no_overlap)
