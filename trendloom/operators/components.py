"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and it halves long paths instead of traversing them hop by hop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import Scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected ``(a, b)`` edges.

    ``root`` is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    scratch = Scratch(edges_df.sparkSession)
    edges = scratch.store(
        edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("edges") > 1)).isEmpty()
