"""Breadth-first search over groups of fully connected nodes (cliques)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, size, when

from trendloom.operators.joins import lookup_join
from trendloom.operators.lineage import materialise


def hop_distances(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, via)`` for every node reachable from a ``node`` in ``sources``.

    Each row of ``groups`` is an id and an array of members. ``via`` is the smallest predecessor on
    a shortest path. The search alternates between nodes and groups to avoid generating member
    pairs. Visited groups are dropped, so each level processes less data than the previous one.
    """
    unvisited = groups.toDF("group", "members")
    frontier = sources
    levels = []
    while True:
        expanded = materialise(_expand_frontier(unvisited, frontier))
        found = expanded.dropna(subset="via").select(
            explode("members").alias("node"), "via"
        )
        levels.append(found.withColumn("hops", lit(len(levels) + 1)))
        if found.isEmpty():
            break
        unvisited = expanded.filter(col("via").isNull())
        frontier = found.select("node").distinct()
    reached = reduce(DataFrame.unionByName, levels).groupBy("node", "hops")
    level_zero = sources.withColumn("hops", lit(0))
    return reached.agg(F.min("via").alias("via")).unionByName(
        level_zero, allowMissingColumns=True
    )


def _expand_frontier(groups: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return each group's smallest frontier node as ``via``, and its non-frontier members."""
    memberships = groups.select("group", explode("members").alias("node"))
    joined = lookup_join(
        memberships, frontier.withColumn("via", col("node")), ["node"], "left"
    )
    non_frontier = collect_list(when(col("via").isNull(), col("node")))
    regrouped = joined.groupBy("group").agg(
        F.min("via").alias("via"), non_frontier.alias("members")
    )
    return regrouped.filter(size("members") > 0)
