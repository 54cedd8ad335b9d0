"""Artist recommendations using segment-based collaborative filtering.

Users are assigned to segments (the ``taste`` column) by factorising their play counts. An artist's
score for a user is the share of that user's segment who play the artist. Artists are therefore
ranked once per segment rather than once per user, so the cost scales with the number of plays
rather than with users times artists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    sequence,
    sort_array,
    struct,
)

from trendloom.learning.factors import compute_dominant_factors
from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import (
    materialise,
    materialise_with_metrics,
    with_row_index,
)
from trendloom.operators.ranking import top_per_group

# Prior weight, in users, for smoothing a segment's shares towards the global average.
AVERAGE_MEMBERS = 5

RANKS_PER_BLOCK = 32


def recommend(plays: DataFrame, size: int = 10, groups: int = 16) -> DataFrame:
    """Return each user's top ``size`` artists from ``plays``, excluding those already played.

    For a user who has played ``n`` artists, the results must be within the top ``size + n`` of the
    segment's ranking, so only those are considered as candidates.
    """
    interactions = materialise(
        plays.dropna(subset=["userid", "artist"])
        .groupBy("userid", "artist")
        .agg(log1p(count("*")).alias("liking"))
    )
    segments = compute_dominant_factors(interactions, groups, iterations=5, penalty=0.1)
    users, metrics = materialise_with_metrics(
        interactions.groupBy("userid")
        .agg((count("*") + size).alias("ranks_needed"))
        .join(segments.select("userid", col("factor").alias("taste")), "userid"),
        deepest=F.max("ranks_needed"),
    )
    ranking = _rank_artists_by_segment(
        materialise(_score_artists_by_segment(interactions, users))
    )
    candidate_artists = candidates(
        users, ranking.filter(col("place") < (metrics["deepest"] or 0))
    )
    unplayed_artists = candidate_artists.join(
        interactions, ["userid", "artist"], "left_anti"
    )
    top_artists = top_per_group(
        unplayed_artists, ["userid"], [desc("score"), "artist"], size
    )
    return top_artists.select("userid", "rank", "artist", "score")


def candidates(users: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return ``(userid, artist, score)`` for the top ``ranks_needed`` of each user's segment."""
    block = floor(col("place") / RANKS_PER_BLOCK) * RANKS_PER_BLOCK
    entries = sort_array(collect_list(struct("place", "artist", "score")))
    blocks = ranking.groupBy("taste", block.alias("block")).agg(
        entries.alias("entries")
    )
    ranks_needed = col("ranks_needed")
    block_starts = sequence(lit(0), ranks_needed - 1, lit(RANKS_PER_BLOCK))
    return (
        lookup_join(
            users.withColumn("block", explode(block_starts)), blocks, ["taste", "block"]
        )
        .select(
            "userid",
            inline(F.slice("entries", 1, (ranks_needed - col("block")).cast("int"))),
        )
        .drop("place")
    )


def _rank_artists_by_segment(scores: DataFrame) -> DataFrame:
    """Add ``place``, each artist's zero-based rank in its segment, using one distributed sort.

    Assumes that every segment has a score for every artist.
    """
    num_artists = scores.groupBy("taste").count().agg(F.max("count")).first()[0] or 1
    indexed_df = with_row_index(
        scores.orderBy("taste", desc("score"), "artist"), "place"
    )
    return indexed_df.withColumn("place", col("place") % num_artists)


def _score_artists_by_segment(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(artist, taste, score)`` for every artist and segment."""
    segment_sizes = dict(users.groupBy("taste").count().collect()) or {0: 1}
    prior_count = AVERAGE_MEMBERS * count("*") / sum(segment_sizes.values())

    def score_for_segment(segment: int) -> Column:
        smoothed_count = count_if(col("taste") == segment) + prior_count
        share = smoothed_count / (segment_sizes[segment] + AVERAGE_MEMBERS)
        return struct(lit(segment).alias("taste"), share.alias("score"))

    return (
        lookup_join(interactions, users, ["userid"])
        .groupBy("artist")
        .agg(array(*map(score_for_segment, segment_sizes)).alias("scores"))
        .select("artist", inline("scores"))
    )
