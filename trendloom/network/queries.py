"""Ready-to-run network analyses over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.inputs import tagged_titles
from trendloom.network import structure
from trendloom.network.links import cooccurrence
from trendloom.network.stories import assign_stories


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur in titles and compute their lift."""
    return cooccurrence(tagged_titles(spark, data_dir))


def entity_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score entities by PageRank centrality in the co-occurrence graph."""
    return structure.compute_influence(
        structure.entity_graph(tagged_titles(spark, data_dir))
    )


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of entities that frequently co-occur."""
    return structure.community_members(
        structure.entity_graph(tagged_titles(spark, data_dir))
    )


def entity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's hop distance from the entity mentioned in the most titles."""
    return structure.hops_from_top_entity(tagged_titles(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into stories by shared entities and publication time."""
    return assign_stories(tagged_titles(spark, data_dir))
