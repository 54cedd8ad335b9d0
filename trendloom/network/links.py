"""Compute entity co-occurrence in titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
)

from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import with_pushdown_barrier, materialise
from trendloom.operators.pairs import (
    LIST_CHUNK_SIZE,
    explode_pairs,
    aggregate_and_chunk_lists,
)
from trendloom.recognition.mentions import ENTITY, named_entity_tags


def filter_by_entity_count(tagged: DataFrame, min_entities: int) -> DataFrame:
    """Add a sorted, deduplicated ``entities`` array and keep titles with ``min_entities`` or more."""
    entities = sort_array(array_distinct(named_entity_tags()))
    titles = with_pushdown_barrier(
        tagged.filter(size("ner") >= min_entities), entities=entities
    )
    return titles.filter(size("entities") >= min_entities).drop("ner")


def distinct_entity_sets(tagged: DataFrame) -> DataFrame:
    """Materialise the distinct ``entities`` sets, each with a ``titles`` count and a ``set_id``."""
    entity_sets = (
        filter_by_entity_count(tagged, 1)
        .groupBy("entities")
        .agg(count("*").alias("titles"))
    )
    return materialise(entity_sets.withColumn("set_id", monotonically_increasing_id()))


def title_counts(entity_sets: DataFrame) -> DataFrame:
    """Sum ``titles`` for each ``entity`` over the sets that contain it."""
    members = entity_sets.select(explode("entities").alias("entity"), "titles")
    return members.groupBy("entity").agg(F.sum("titles").alias("titles"))


def prune_long_lists(entity_sets: DataFrame, allowed_entities: DataFrame) -> DataFrame:
    """Remove entities not in ``allowed_entities`` from the long lists of distinct ``entity_sets``.

    This avoids generating pairs that would be discarded later. Short lists are left unchanged
    because they are cheaper to explode than to shuffle.
    """
    is_long = size("entities") > LIST_CHUNK_SIZE
    group_cols = [name for name in entity_sets.columns if name != "entities"]
    exploded = entity_sets.filter(is_long).select(
        *group_cols, explode("entities").alias("entity")
    )
    pruned = (
        lookup_join(exploded, allowed_entities, ["entity"], "left_semi")
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("entity")).alias("entities"))
    )
    return entity_sets.filter(~is_long).unionByName(pruned)


def entity_links(entity_sets: DataFrame) -> DataFrame:
    """Return ``(a, b, weight)`` co-occurrence edges with ``a < b``, weighted by total ``titles``."""
    chunks = aggregate_and_chunk_lists(
        entity_sets, "entities", [], F.sum("titles").alias("titles")
    )
    return (
        explode_pairs(chunks, "entities")
        .groupBy("a", "b")
        .agg(F.sum("titles").alias("weight"))
    )


def cooccurrence(tagged: DataFrame, min_support: int = 2) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_support`` titles.

    ``lift`` is the ratio of the observed count to the count expected under independence.
    """
    entity_sets = distinct_entity_sets(tagged)
    frequent_entities = title_counts(entity_sets).filter(col("titles") >= min_support)
    pairs = entity_links(prune_long_lists(entity_sets, frequent_entities))
    pairs = pairs.withColumnRenamed("weight", "together").filter(
        col("together") >= min_support
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, frequent_entities.toDF(side, f"titles_{side}"), [side]
        )
    total_titles = entity_sets.select(F.sum("titles")).scalar()
    lift = col("together") / col("titles_a") * total_titles / col("titles_b")
    entity_cols = [
        col(side)[field].alias(f"{field}_{side}") for side in "ab" for field in ENTITY
    ]
    return pairs.select(
        *entity_cols, "together", "titles_a", "titles_b", lift.alias("lift")
    )
