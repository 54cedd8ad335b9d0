"""Entity resolution for names split across multiple labels or spellings."""

import unicodedata
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    inline_outer,
    length,
    lower,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    trim,
    unix_date,
    when,
)
from xxhash import xxh64_intdigest

from trendloom.functions.numbers import floor_to_multiple
from trendloom.operators.joins import lookup_join, shuffled_lookup_join
from trendloom.operators.lineage import materialise, with_row_index
from trendloom.operators.ranking import most_frequent
from trendloom.recognition.mentions import ENTITY, count_mentions
from trendloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_label_conflicts(mentions: DataFrame) -> DataFrame:
    """Find entity texts that have multiple labels, and return the majority label for each."""
    return (
        count_mentions(mentions)
        .groupBy("text")
        .agg(
            sort_array(collect_list("label")).alias("labels"),
            F.sum("mentions").alias("mentions"),
            most_frequent("label", "mentions").alias("majority_label"),
            (F.max("mentions") / F.sum("mentions")).alias("majority_share"),
        )
        .filter(size("labels") > 1)
    )


def alias_key(text: Column) -> Column:
    """Normalise Unicode, case and whitespace, and strip a leading ``the`` and trailing ``'s``."""
    # Spark has no Unicode normalisation, so use a UDF. Only non-ASCII names need it.
    non_ascii_text = when(length(text) != octet_length(text), text)
    lowercased = coalesce(
        arrow_udf(_normalize_and_lowercase, "string")(non_ascii_text), lower(text)
    )
    normalised = trim(regexp_replace(lowercased, r"[ \t\n\r\xA0]+", " "))
    return regexp_replace(normalised, r"\Athe |['\x{2019}]s\z", "")


def _normalize_and_lowercase(names: pa.Array) -> pa.Array:
    lowercased = [
        name and unicodedata.normalize("NFC", name).lower()
        for name in names.to_pylist()
    ]
    return pa.array(lowercased, pa.string())


def merge_aliases(mentions: DataFrame) -> DataFrame:
    """Map each entity to the most mentioned spelling with the same :func:`alias_key` and label."""
    counts = count_mentions(mentions)
    entities = materialise(counts.withColumn("alias_key", alias_key(col("text"))))
    alias_groups = entities.groupBy("alias_key", "label").agg(
        most_frequent("text", "mentions").alias("canonical_text"),
        F.sum("mentions").alias("group_mentions"),
    )
    merged = lookup_join(entities, alias_groups, ["alias_key", "label"])
    return merged.select(
        *ENTITY, "alias_key", "canonical_text", "mentions", "group_mentions"
    )


def find_spelling_corrections(
    mentions: DataFrame, min_length: int = 6, min_ratio: int = 5
) -> DataFrame:
    """Map each name to the most mentioned name at edit distance 1, if that one is far more common.

    Two distinct names are one edit apart if and only if they share an edit key: the prefix and
    suffix around a character or insertion point. Keys are hash pairs and names are shuffled as
    numeric IDs, so the cost is linear in name length. Only the most mentioned name per key can be
    selected, so candidates are reduced to that one before the join, and only each name's best
    match is verified against its text.
    The keys are many times larger than the stored names, so neither is ever broadcast.
    """
    counts = materialise(count_mentions(mentions.filter(length("text") >= min_length)))
    names = with_row_index(counts.orderBy(desc("mentions"), *ENTITY), "number")

    def explode_edit_keys(df: DataFrame) -> DataFrame:
        keys = arrow_udf(
            _build_edit_keys, "array<struct<before: bigint, after: bigint>>"
        )("text")
        return df.withColumn("keys", keys).select(
            "number", "label", inline_outer("keys")
        )

    join_keys = ["label", "before", "after"]
    best_id = F.min("number").alias("best")
    candidates = (
        explode_edit_keys(names.filter(col("mentions") >= min_ratio))
        .groupBy(*join_keys)
        .agg(best_id)
    )
    matched = shuffled_lookup_join(explode_edit_keys(names), candidates, join_keys)
    best_matches = (
        matched.filter(col("best") != col("number"))
        .groupBy("number")
        .agg(F.min("best"))
    )
    misspelt = names.join(best_matches.toDF("number", "best").hint("merge"), "number")
    corrections = names.select("number", "text", "mentions")
    corrections = corrections.toDF("best", "corrected_text", "corrected_mentions")
    return (
        shuffled_lookup_join(misspelt, corrections, ["best"])
        .filter(col("corrected_mentions") >= min_ratio * col("mentions"))
        .filter(arrow_udf(_is_one_edit_apart, "boolean")("text", "corrected_text"))
        .select(*ENTITY, "mentions", "corrected_text", "corrected_mentions")
    )


def _build_edit_keys(names: pa.Array) -> pa.Array:
    def hash_prefixes(text: str) -> list[int]:
        return [
            *accumulate(
                text,
                lambda acc, char: xxh64_intdigest(char.encode(), acc) >> 1,
                initial=0,
            )
        ]

    keys = []
    for name in names.to_pylist():
        prefix_hashes = hash_prefixes(name)
        suffix_hashes = hash_prefixes(name[::-1])[::-1]
        keys.append(
            [*zip(prefix_hashes, suffix_hashes), *zip(prefix_hashes, suffix_hashes[1:])]
        )
    return pa.array(
        keys, pa.list_(pa.struct({"before": pa.int64(), "after": pa.int64()}))
    )


def _is_one_edit_apart(names: pa.Array, others: pa.Array) -> pa.Array:
    """Check in linear time whether each pair of names has an edit distance of exactly 1.

    Spark's ``levenshtein`` takes quadratic time, even with a threshold.
    """

    def is_single_edit(a: str, b: str) -> bool:
        prefix_len = len(commonprefix([a, b]))
        suffix_len = len(commonprefix([a[::-1], b[::-1]]))
        return (
            a != b
            and min(prefix_len + suffix_len, len(a), len(b)) >= max(len(a), len(b)) - 1
        )

    return pa.array(
        map(is_single_edit, names.to_pylist(), others.to_pylist()), pa.bool_()
    )


def resolve_surnames(mentions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Resolve each day's surname-only mentions to the most mentioned matching full name.

    A full name matches if it ends in a space and the surname, and is a candidate if it was
    mentioned on that ``date`` or up to ``lookback_days`` before. Both sides are pre-aggregated by
    day and joined on date buckets, so even a common surname has few rows per join key.
    """
    people = mentions.filter((col("label") == "PERSON") & (col("text") != ""))
    daily_counts = materialise(count_mentions(people, "date"))
    daily_counts = daily_counts.withColumn("surname", substring_index("text", " ", -1))
    is_full_name = col("text").contains(" ")
    bucket_days = lookback_days + 1
    bucket = floor_to_multiple(unix_date("date"), bucket_days)

    surnames = daily_counts.filter(~is_full_name).select("surname", "date", "mentions")
    surname_buckets = surnames.select(
        "surname", "date", explode(array(bucket - bucket_days, bucket))
    )
    full_names = daily_counts.filter(is_full_name).select(
        "surname", "text", "date", "mentions", bucket
    )
    best_matches = (
        lookup_join(
            full_names.toDF("surname", "full_name", "seen", "support", "bucket"),
            surname_buckets.toDF("surname", "date", "bucket"),
            ["surname", "bucket"],
        )
        .filter(datediff("date", "seen").between(0, lookback_days))
        .groupBy("surname", "date", "full_name")
        .agg(F.sum("support").alias("support"))
        .groupBy("surname", "date")
        .agg(
            count("*").alias("candidates"),
            most_frequent("full_name", "support").alias("full_name"),
            F.max("support").alias("support"),
        )
    )
    return surnames.join(best_matches, ["surname", "date"], "left").fillna(
        0, ["candidates", "support"]
    )
