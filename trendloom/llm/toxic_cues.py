"""Derive word-level labels from document-level labels to train the toxicity tagger.

A cue is a word or word prefix that occurs almost exclusively in toxic documents. Many rare words
do so by chance, or because a toxic document has near-duplicates. Cues are therefore selected
greedily, and a document is down-weighted for each selected cue that already covers it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    get,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    when,
    zeroifnull,
)

from trendloom.llm.crf import PREFIX_LENGTHS
from trendloom.llm.sampling import sample_ids, isin_ids, select_texts_by_id
from trendloom.llm.spans import bind, match_spans

LETTER = r"[\p{L}\p{N}]"

# Suffix that marks a cue as a whole word rather than a prefix.
WORD_END = "$"

# A document gives a cue one vote per distinct matching word, up to this limit.
MAX_VOTES = 3

MAX_CANDIDATES = 2000
MIN_TOXIC_PER_CLEAN = 4
MIN_LOG_LIKELIHOOD_RATIO = 6
EXPLAINED_SHARE = 0.5

# Minimum gain to select a cue, both in documents and as a fraction of the toxic documents.
MIN_GAIN, MIN_GAIN_SHARE = 1, 0.004


class Candidate(NamedTuple):
    """A candidate cue, with one document id per toxic vote and the count of clean votes."""

    cue: str
    toxic_ids: Sequence[int]
    clean: int


def label_spans(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000
) -> DataFrame:
    """Return ``(text, spans)`` for a labelled sample, marking cue matches in toxic documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). The sample is limited to 32 MB and
    ``max_documents``, a quarter of which is reserved for toxic documents. Null labels and ids are
    skipped, and a document sampled with both labels is treated as toxic.
    """
    toxic_ids = sample_ids(labels.filter("toxic = 1"), "doc_id", max_documents // 4)
    clean_ids = sample_ids(labels.filter("toxic = 0"), "doc_id", max_documents * 3 // 4)
    sample = select_texts_by_id(documents, "doc_id", "text", toxic_ids | clean_ids)
    sample = sample.withColumn("toxic", isin_ids("id", toxic_ids))
    n_docs, n_toxic = sample.agg(F.count("*"), count_if("toxic")).first()
    cues = (
        select_cues(_find_candidates(sample, n_toxic / n_docs))
        if 0 < n_toxic < n_docs
        else []
    )
    cue_pattern = (
        "|".join(cue.replace(WORD_END, f"(?!{LETTER})") for cue in cues) or "(?!)"
    )
    toxic_text = when(col("toxic"), col("text")).otherwise("")
    spans = match_spans(toxic_text, f"(?iu)(?<!{LETTER})(?:{cue_pattern}){LETTER}*")
    return sample.select("text", spans.alias("spans"))


def select_cues(candidates: Sequence[Candidate]) -> list[str]:
    """Greedily select cues by gain until none meets the minimum, breaking ties by input order."""
    ids = sorted({doc_id for candidate in candidates for doc_id in candidate.toxic_ids})
    votes = np.zeros((len(candidates), len(ids)))
    for row, candidate in zip(votes, candidates):
        np.add.at(row, np.searchsorted(ids, candidate.toxic_ids), 1)
    penalties = np.array([float(candidate.clean) for candidate in candidates])
    doc_weights, cues = np.ones(len(ids)), []
    min_gain = max(MIN_GAIN, MIN_GAIN_SHARE * len(ids))
    while (gains := votes @ doc_weights - penalties).max(initial=0) >= min_gain:
        best_index = int(gains.argmax())
        cues.append(cue := candidates[best_index].cue)
        doc_weights *= (1 - EXPLAINED_SHARE) ** votes[best_index]
        overlaps = [
            other.cue.startswith(cue) or cue.startswith(other.cue)
            for other in candidates
        ]
        penalties[overlaps] = np.inf
    return cues


def _find_candidates(sample: DataFrame, toxic_prior: float) -> list[Candidate]:
    """Return the top candidates by net toxic votes, preferring frequent, then longer cues on ties."""
    words = explode(regexp_extract_all("text", lit(f"{LETTER}+"), 0)).alias("word")
    occurrences = sample.select("id", "toxic", words)
    grouped_words = occurrences.groupBy(lower("word").alias("word"), "toxic")
    word_stats = grouped_words.agg(
        collect_set("id").alias("ids"), F.count("*").alias("uses")
    )
    word_cue = concat("word", lit(WORD_END))
    cues = array_distinct(
        array(word_cue, *[left(word_cue, lit(n)) for n in PREFIX_LENGTHS])
    )

    def cap_votes(ids: Column) -> Column:
        return F.filter(
            ids, lambda doc_id, i: ~doc_id.eqNullSafe(get(ids, i - MAX_VOTES))
        )

    def collect_votes(is_toxic: bool) -> Column:
        id_lists = collect_list(when(col("toxic") == is_toxic, col("ids")))
        return bind(sort_array(flatten(id_lists)), cap_votes)

    cue_stats = (
        word_stats.withColumn("cue", explode(cues))
        .groupBy("cue")
        .agg(
            collect_votes(True).alias("toxic_ids"),
            size(collect_votes(False)).alias("clean"),
            F.sum("uses").alias("uses"),
        )
    )
    n_toxic = size("toxic_ids")
    n_clean = col("clean")
    llr = sum(
        zeroifnull(count * log(count / (n_toxic + n_clean) / prior))
        for count, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    is_predictive = (n_toxic >= MIN_TOXIC_PER_CLEAN * n_clean) & (
        llr >= MIN_LOG_LIKELIHOOD_RATIO
    )
    is_recurring = array_min("toxic_ids") < array_max("toxic_ids")
    sort_keys = [n_clean - n_toxic, desc("uses"), -length("cue"), "cue"]
    top_cues = (
        cue_stats.filter(is_predictive & is_recurring)
        .orderBy(*sort_keys)
        .limit(MAX_CANDIDATES)
    )
    return [Candidate(*row[:3]) for row in top_cues.collect()]
