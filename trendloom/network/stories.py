"""Cluster titles into stories by shared entities and publication time."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from trendloom.functions.numbers import floor_to_multiple
from trendloom.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from trendloom.network.links import (
    prune_long_lists,
    title_counts,
    filter_by_entity_count,
)
from trendloom.operators.components import connected_components
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.operators.lineage import materialise
from trendloom.operators.pairs import explode_pairs, aggregate_and_chunk_lists
from trendloom.operators.sequences import bucket_spans, sessionise_spans


def assign_stories(
    tagged: DataFrame, max_gap: datetime.timedelta = datetime.timedelta(hours=48)
) -> DataFrame:
    """Assign a story to each title that has a publication time and at least two entities.

    Titles are linked if they share two entities and are at most ``max_gap`` apart; a story is a
    connected component of these links. To avoid pairwise comparison, titles with the same entities
    and time bucket are grouped into an episode, identified by its minimum ``tag_id``. Episodes are
    then sessionised by entity pair, and sessions that share an episode belong to the same story.
    """
    gap_micros = duration_to_micros(max_gap)
    titles = filter_by_entity_count(
        tagged.filter(col("published").isNotNull()), 2
    ).select("tag_id", "entities", to_epoch_micros(col("published")).alias("micros"))
    aggregates = [F.min("tag_id").alias("episode"), count("*").alias("titles")]
    episodes = materialise(
        bucket_spans(titles, ["entities"], "micros", gap_micros, *aggregates)
    )
    components = connected_components(_episode_links(episodes, gap_micros)).toDF(
        "episode", "root"
    )

    assigned = episodes.join(components, "episode", "left")
    assigned = assigned.withColumn("story_id", coalesce("root", "episode"))
    stories = assigned.groupBy("story_id").agg(
        F.sum("titles").alias("story_titles"),
        from_epoch_micros(F.min("first")).alias("story_start"),
        from_epoch_micros(F.max("last")).alias("story_end"),
    )
    story_lookup = lookup_join(
        assigned.select("entities", "bucket", "story_id"), stories, ["story_id"]
    )
    bucketed = titles.withColumn("bucket", floor_to_multiple(col("micros"), gap_micros))
    titles_with_story = salted_join(bucketed, story_lookup, ["entities", "bucket"])
    return titles_with_story.select("tag_id", *stories.columns)


def _episode_links(episodes: DataFrame, gap_micros: int) -> DataFrame:
    """Return ``(a, b)`` edges from each episode to the minimum episode id in each of its sessions."""
    recurring = title_counts(episodes.withColumn("titles", lit(1))).filter(
        col("titles") > 1
    )
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    pruned = prune_long_lists(episodes, recurring)
    chunks = aggregate_and_chunk_lists(
        pruned, "entities", ["episode", "bucket"], *time_bounds
    )
    pairs = explode_pairs(chunks, "entities")
    spans = pairs.groupBy("a", "b", "bucket").agg(
        *time_bounds, F.min("episode").alias("least"), count("*").alias("episodes")
    )
    session_window = Window.partitionBy("a", "b", "chain")
    session_roots = (
        sessionise_spans(spans, ["a", "b"], gap_micros)
        .withColumn("least", F.min("least").over(session_window))
        .withColumn("episodes", F.sum("episodes").over(session_window))
        .filter(col("episodes") > 1)
        .select("a", "b", "bucket", "least")
    )
    pairs_with_root = lookup_join(pairs, session_roots, ["a", "b", "bucket"])
    return pairs_with_root.select("episode", "least").toDF("a", "b")
