"""Centrality and community detection on a weighted, undirected graph."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trendloom.operators.joins import shuffled_lookup_join
from trendloom.operators.lineage import Scratch, materialise, materialise_with_metrics

# Broadcasting a few values per node avoids shuffling the edges. This caps the total number of nodes
# broadcast across all iterations of one computation.
MAX_BROADCAST_NODES = 1_000_000

CHECKPOINT_INTERVAL = 5

# Each sweep joins the candidate and current communities, plus the volumes for each of the three
# uses of those DataFrames.
JOINS_PER_SWEEP = 5


@dataclass(frozen=True)
class Graph:
    """A materialised graph with integer node ids.

    ``nodes`` has ``node``, ``name``, ``neighbours`` and ``strength`` (the weighted degree).
    ``edges`` has ``node``, ``target`` and ``weight``, with each edge stored in both directions.
    """

    nodes: DataFrame
    edges: DataFrame
    node_count: int
    total_strength: int

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph from distinct ``(a, b, weight)`` edges with endpoints of any type."""
        directions = array(
            struct(col("a").alias("name"), col("b").alias("other")),
            struct(col("b").alias("name"), col("a").alias("other")),
        )
        directed = materialise(links).select(inline(directions), "weight")
        nodes, metrics = materialise_with_metrics(
            directed.groupBy("name")
            .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
            .withColumn("node", monotonically_increasing_id()),
            nodes=F.count("*"),
            strength=F.sum("strength"),
        )
        node_ids = nodes.select("name", "node")
        indexed = shuffled_lookup_join(directed, node_ids, ["name"]).drop("name")
        indexed = shuffled_lookup_join(
            indexed, node_ids.toDF("other", "target"), ["other"]
        )
        edges = materialise(indexed.select("node", "target", "weight"))
        return cls(nodes, edges, metrics["nodes"], metrics["strength"] or 0)

    def attach(
        self, rows: DataFrame, node_attrs: DataFrame, on: str = "node", joins: int = 1
    ) -> DataFrame:
        """Join ``rows`` to a few attributes per node id ``on``, avoiding skew from hub nodes.

        ``joins`` is the number of joins sharing :data:`MAX_BROADCAST_NODES`, including this one.
        """
        if self.node_count * joins <= MAX_BROADCAST_NODES:
            return rows.join(broadcast(node_attrs), on)
        return shuffled_lookup_join(rows, node_attrs, [on])


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return weighted PageRank as ``(node, score)`` after ``iterations`` steps; scores sum to 1."""
    uniform_score = 1 / max(graph.node_count, 1)
    incoming_score = F.sum(col("score") * col("weight") / col("strength"))
    scores = graph.nodes.select("node", "strength", lit(uniform_score).alias("score"))
    scratch = Scratch(scores.sparkSession)
    for iteration in range(1, iterations + 1):
        scores = (
            graph.attach(graph.edges, scores, joins=iterations)
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = scratch.store(scores)
    return scores.drop("strength")


def communities(
    graph: Graph, opening_resolutions: Sequence[float] = (3, 3)
) -> DataFrame:
    """Detect communities by greedy modularity optimisation and return ``(node, community)``.

    In each sweep, all nodes move simultaneously to the neighbouring community with the highest
    modularity gain. Nodes may only move to a higher-volume community, so the largest community a
    sweep changes can only grow, which guarantees convergence. Sweeps repeat until no node moves.
    Higher resolutions in the first sweeps let small communities form before a hub's community can
    absorb their members.
    """
    assignments = graph.nodes.select("node", "strength", col("node").alias("community"))
    scratch = Scratch(assignments.sparkSession)
    sweep_counter = count(1)
    for resolution in (*opening_resolutions, 1):
        assignments = scratch.store(
            _sweep(graph, assignments, resolution, next(sweep_counter))
        )
    while not assignments.filter("has_moved").isEmpty():
        assignments = scratch.store(_sweep(graph, assignments, 1, next(sweep_counter)))
    return assignments.select("node", "community")


def _sweep(
    graph: Graph, assignments: DataFrame, resolution: float, sweep_number: int
) -> DataFrame:
    join_count = JOINS_PER_SWEEP * sweep_number
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    with_volume = graph.attach(assignments, volumes, "community", join_count)
    candidates = with_volume.select("node", "community", "volume")
    community_weights = (
        graph.attach(graph.edges, candidates, joins=join_count)
        .select(col("target").alias("node"), "community", "volume", "weight")
        .unionByName(candidates.withColumn("weight", lit(0)))
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    current = with_volume.select(
        "node", "strength", struct("volume", "community").alias("home")
    )
    candidate = struct("volume", "community")
    strength = col("strength")
    volume = col("volume")
    is_current = candidate == col("home")
    penalty = resolution * strength / graph.total_strength
    gain = col("weight") - penalty * when(is_current, volume - strength).otherwise(
        volume
    )
    best = F.max(struct(gain, is_current.alias("at_home"), "community"))
    return (
        graph.attach(community_weights, current, joins=join_count)
        .filter(candidate >= col("home"))
        .groupBy("node", "strength")
        .agg(
            best["community"].alias("community"), (~best["at_home"]).alias("has_moved")
        )
    )
