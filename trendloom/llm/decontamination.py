"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Documents and benchmarks use the same normalisation: A-Z is lower-cased, and a word is a run of
ASCII letters, digits and non-ASCII characters. The automaton holds every benchmark word n-gram, so
a single scan of each text finds all matches without shuffling the documents.
"""

import math
import string
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from trendloom.llm.tables import text_or_empty
from trendloom.llm.texts import chunk_text, make_text_udf, find_true_runs
from trendloom.operators.lineage import materialise, materialise_with_metrics

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# An automaton uses up to 80 bytes of Python worker memory per byte of n-gram text.
MAX_NGRAM_BYTES = 4 << 20

PASSAGE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("passages", pa.list_(PASSAGE_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, passages, item_ids)`` for each ``(doc_id, text)`` row.

    ``n_hit`` counts the words covered by a benchmark n-gram match. ``passages`` are the maximal
    runs of matched words, with ``start`` and exclusive ``end`` as code point offsets into the
    original text. ``item_ids`` are the distinct ids of the matched items, as sorted strings; items
    with a null id still match but are not listed. ``options`` are passed to :func:`scan`.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    rows and null document ids are preserved, and other columns are ignored. An empty benchmark
    matches nothing, and empty ``documents`` produce an empty result.
    """
    scanned = scan(documents.select("doc_id", "text"), benchmark, **options)
    n_hit = aggregate("passages.n_words", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return scanned.select("record.doc_id", "findings.*").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "passages", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all input columns."""
    scanned = scan(documents, benchmark, **options)
    return scanned.where(size("findings.passages") == 0).select("record.*")


def scan(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_window_bytes: int = MAX_NGRAM_BYTES,
) -> DataFrame:
    """Scan for benchmark n-grams and return each input row as ``record`` with its ``findings``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an
    answer. An n-gram is ``window_words`` consecutive words of a field, or the whole field if it is
    shorter. The n-grams are measured before broadcasting. If they exceed ``max_window_bytes``, they
    are sharded across automata, with one pass over the documents per shard and the same result.
    """
    ngrams, metrics = materialise_with_metrics(
        _build_benchmark_ngrams(benchmark, fields, window_words),
        size=F.sum(octet_length("window")),
    )
    num_shards = math.ceil((metrics["size"] or 1) / max_window_bytes)
    shard_id = pmod(xxhash64("window", "item_id"), lit(num_shards))
    rows = documents.select(struct("*").alias("record"))
    rows = rows.withColumn("findings", _match_ngrams(ngrams.where(shard_id == 0)))
    for i in range(1, num_shards):
        merged_findings = _match_ngrams(ngrams.where(shard_id == i), col("findings"))
        rows = materialise(rows).withColumn("findings", merged_findings)
    return rows


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], n: int
) -> DataFrame:
    texts = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(text_or_empty, fields))).alias("text"),
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = texts.select(
        "item_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - n + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, n), " ")
    )
    exploded = items.select("item_id", explode(ngrams).alias("window"))
    return exploded.where(col("window") != "").distinct()


def _match_ngrams(ngrams: DataFrame, *prior_findings: Column) -> Column:
    item_ids_by_ngram = {}
    for item_id, ngram in ngrams.collect():
        item_ids_by_ngram.setdefault(ngram, []).append(item_id)
    broadcast = ngrams.sparkSession.sparkContext.broadcast(item_ids_by_ngram)
    match_udf = make_text_udf(
        lambda: NgramMatcher(broadcast.value).scan, from_arrow_type(FINDINGS_TYPE)
    )
    return match_udf(text_or_empty("record.text"), *prior_findings)


class NgramMatcher:
    """An Aho-Corasick matcher over UTF-8 bytes, with one space before and after each word."""

    def __init__(self, item_ids_by_ngram: dict[str, list]):
        self.items = {
            _delimit_words(ngram.encode()): ids
            for ngram, ids in item_ids_by_ngram.items()
        }
        self.automaton = ahocorasick.Automaton()
        for ngram in self.items:
            self.automaton.add_word(ngram, ngram)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array, prior_findings: pa.Array | None = None) -> pa.Array:
        """Return a :data:`FINDINGS_TYPE` struct per text, merged with any ``prior_findings``."""
        empty = {"passages": [], "item_ids": []}
        prior = (
            [empty] * len(texts)
            if prior_findings is None
            else prior_findings.to_pylist()
        )
        return pa.array(
            map(self._scan_text, texts.cast(pa.binary()).to_pylist(), prior),
            FINDINGS_TYPE,
        )

    def _scan_text(self, text: bytes, prior_findings: dict) -> dict:
        normalised = text.translate(NORMALISATION_TABLE)
        delimited = _delimit_words(normalised)
        match_mask = np.zeros(len(delimited), bool)
        matched_ngrams = set()
        for end_idx, ngram in self.automaton.iter(delimited) if self.items else ():
            match_mask[end_idx + 1 - len(ngram) : end_idx] = True
            matched_ngrams.add(ngram)
        if not matched_ngrams:
            return {**prior_findings, "n_words": delimited.count(" ") - 1}

        # A word is matched if the mask covers its leading space.
        is_matched = match_mask[
            np.frombuffer(delimited.encode("latin-1"), np.uint8) == ord(" ")
        ][:-1]
        for passage in prior_findings["passages"]:
            is_matched[passage["first_word"] :][: passage["n_words"]] = True
        offsets = _word_offsets(normalised)
        passages = [
            (a, b - a, offsets[a, 0], offsets[b - 1, 1])
            for a, b in find_true_runs(is_matched)
        ]
        item_ids = set(prior_findings["item_ids"]).union(
            *map(self.items.get, matched_ngrams)
        )
        return {
            "n_words": len(is_matched),
            "passages": [
                dict(zip(PASSAGE_TYPE.names, passage)) for passage in passages
            ],
            "item_ids": sorted(item_ids - {None}),
        }


def _delimit_words(normalised: bytes) -> str:
    delimited_chunks = (
        b" ".join([*chunk.split(), b""]) for chunk in chunk_text(normalised)
    )
    return b"".join([b" ", *delimited_chunks]).decode("latin-1")


def _word_offsets(normalised: bytes) -> np.ndarray:
    """Return each word's start and end in code points, by skipping UTF-8 continuation bytes."""
    data = np.frombuffer(normalised, np.uint8)
    return find_true_runs(data[data & 0xC0 != 0x80] != ord(" "))
