"""Entity graph analytics: PageRank, community detection and hop distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, size

from trendloom.network.links import (
    distinct_entity_sets,
    entity_links,
    title_counts,
    filter_by_entity_count,
)
from trendloom.operators.graphs import Graph, communities, page_rank
from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import materialise
from trendloom.operators.traversal import hop_distances


def entity_graph(tagged: DataFrame) -> Graph:
    """Build the graph of co-occurring entities, with edges weighted by shared title count."""
    entity_sets = filter_by_entity_count(tagged, 2).withColumn("titles", lit(1))
    return Graph.from_links(entity_links(entity_sets))


def compute_influence(graph: Graph) -> DataFrame:
    """Return the degree, weighted degree and PageRank of each entity in the graph."""
    scored_nodes = graph.attach(graph.nodes, page_rank(graph))
    return scored_nodes.select("name.*", "neighbours", "strength", "score")


def community_members(graph: Graph) -> DataFrame:
    """Return each entity in the graph with its community and the community's size."""
    members = communities(graph)
    sizes = members.groupBy("community").agg(count("*").alias("community_size"))
    labelled_nodes = graph.attach(
        graph.nodes, lookup_join(members, sizes, ["community"])
    )
    return labelled_nodes.select("name.*", "strength", "community", "community_size")


def hops_from_top_entity(tagged: DataFrame) -> DataFrame:
    """Return each entity's hop distance and next hop to the entity mentioned in the most titles."""
    entity_sets = distinct_entity_sets(tagged)
    entities = materialise(
        title_counts(entity_sets).withColumnRenamed("entity", "node")
    )
    source_node = entities.orderBy(desc("titles"), "node").limit(1).select("node")
    hyperedges = entity_sets.filter(size("entities") > 1).select("set_id", "entities")
    return entities.join(hop_distances(hyperedges, source_node), "node", "left").select(
        "node.*",
        "hops",
        col("via.text").alias("via_text"),
        col("via.label").alias("via_label"),
    )
