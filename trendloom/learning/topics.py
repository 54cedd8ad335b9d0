"""Unsupervised topic modelling of titles.

Titles are too short for word co-occurrence to be informative. Entities tend to be topic-specific,
so words that co-occur with the same entities form a topic, while common words co-occur with all
entities equally. Factorising the word-entity association matrix therefore recovers the topics
without a stop-word list.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
)

from trendloom.functions.text import words
from trendloom.functions.times import calendar_date
from trendloom.learning.factors import compute_dominant_factors
from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import materialise, materialise_with_metrics
from trendloom.operators.ranking import top_per_group
from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import named_entity_tags
from trendloom.trends.context import MIN_WORD_LENGTH

# Sentinel topic for titles that contain no topic words.
NO_TOPIC = -1

# A word is associated with an entity if observed over expected co-occurrence exceeds this ratio.
MIN_LIFT = 2


def compute_monthly_topics(
    titles: DataFrame, recogniser: Recogniser, topics: int = 16, top_n: int = 8
) -> DataFrame:
    """Compute ``top_words``, ``titles``, ``share`` and ``leading_entities`` per month and topic.

    Each title is assigned to the topic with the highest total word weight. The day is ignored, so
    30 February counts as February; titles with an invalid month have a null ``month``.
    """
    documents = materialise(_build_documents(titles, recogniser))
    vocabulary = materialise(_fit_topic_words(documents, topics))
    assignments = materialise(_assign_topics(documents, vocabulary))
    title_counts = assignments.groupBy("month", "topic").agg(
        F.sum("copies").alias("titles")
    )
    entity_counts = (
        assignments.select(
            "month", "topic", "copies", explode("entities").alias("entity")
        )
        .groupBy("month", "topic", "entity")
        .agg(F.sum("copies").alias("weight"))
    )
    top_words = _top_items_per_group(vocabulary, ["topic"], "word", top_n)
    # A struct join key makes the comparison null-safe for null months.
    join_key = struct("month", "topic")
    top_entities = _top_items_per_group(
        entity_counts.withColumn("cell", join_key), ["cell"], "entity", top_n
    )
    return (
        title_counts.join(top_words, "topic", "left")
        .join(top_entities, join_key == col("cell"), "left")
        .select(
            "month",
            "topic",
            coalesce("word", array()).alias("top_words"),
            "titles",
            (col("titles") / F.sum("titles").over(Window.partitionBy("month"))).alias(
                "share"
            ),
            coalesce("entity", array()).alias("leading_entities"),
        )
    )


def _build_documents(titles: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Deduplicate titles per month and return ``copies``, ``entities`` and non-entity ``words``."""
    month = calendar_date(col("year"), col("month"), lit(1)).alias("month")
    grouped_titles = titles.groupBy(month, trim("title").alias("title"))
    distinct_titles = grouped_titles.agg(count("*").alias("copies"))
    entity_words = words(array_join("ner.text", " "), MIN_WORD_LENGTH)
    return recogniser(distinct_titles, "title").select(
        monotonically_increasing_id().alias("document"),
        "month",
        "copies",
        array_distinct(named_entity_tags()["text"]).alias("entities"),
        array_except(words(col("title"), MIN_WORD_LENGTH), entity_words).alias("words"),
    )


def _fit_topic_words(documents: DataFrame, topics: int) -> DataFrame:
    """Fit the topic model and return ``(word, topic, weight)`` for words assigned to a topic."""
    occurrences = documents.withColumn("word", explode("words"))
    pairs = occurrences.withColumn("entity", explode("entities")).groupBy(
        "word", "entity"
    )
    counts, metrics = materialise_with_metrics(pairs.count(), all=F.sum("count"))
    cooccurrences = counts
    for key in ("word", "entity"):
        marginal_counts = counts.groupBy(key).agg(F.sum("count").alias(f"{key}_count"))
        cooccurrences = lookup_join(cooccurrences, marginal_counts, [key])
    expected_count = col("word_count") / (metrics["all"] or 1) * col("entity_count")
    shifted_pmi = log((col("count") + 1) / (expected_count + 1)) - math.log(MIN_LIFT)
    associations = cooccurrences.select(
        "word", "entity", shifted_pmi.alias("strength")
    ).filter(col("strength") > 0)
    factors = compute_dominant_factors(
        materialise(associations), topics, iterations=8, penalty=0.05
    )
    return factors.toDF("word", "topic", "weight")


def _assign_topics(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    occurrences = documents.select("document", explode("words").alias("word"))
    best_topics = (
        lookup_join(occurrences, vocabulary, ["word"])
        .groupBy("document", "topic")
        .agg(F.sum("weight").alias("support"))
        .groupBy("document")
        .agg(max_by("topic", struct("support", "topic")).alias("topic"))
    )
    return (
        documents.drop("words")
        .join(best_topics, "document", "left")
        .fillna(NO_TOPIC, ["topic"])
    )


def _top_items_per_group(
    df: DataFrame, keys: list[str], item_col: str, top_n: int
) -> DataFrame:
    """Collect each group's ``top_n`` items into a list ordered by descending ``weight``."""
    top_df = top_per_group(df, keys, [desc("weight"), item_col], top_n)
    sorted_items = sort_array(collect_list(struct("rank", item_col)))[item_col]
    return top_df.groupBy(*keys).agg(sorted_items.alias(item_col))
