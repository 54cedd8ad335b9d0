"""Test graph queries against brute-force reference implementations."""

import datetime
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.brute_force import (
    find_component_roots,
    compute_edge_weights,
    read_tagged_titles,
)
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    write_tables,
)
from trendloom.network import queries
from trendloom.operators import graphs


@pytest.mark.parametrize("max_broadcast_nodes", [graphs.MAX_BROADCAST_NODES, 0])
def test_influence_rank(spark, odd_tables, monkeypatch, max_broadcast_nodes):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", max_broadcast_nodes)
    adjacency = compute_edge_weights(read_tagged_titles(odd_tables))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contribs = {
            entity: scores[entity] / adjacency[entity].total() for entity in adjacency
        }
        scores = {
            entity: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[n] * w for n, w in edges.items())
            for entity, edges in adjacency.items()
        }
    ranked = collect_sorted_rows(queries.entity_influence_rank(spark, odd_tables))
    assert len(ranked) == len(adjacency)
    degrees = {
        entity: (len(edges), edges.total()) for entity, edges in adjacency.items()
    }
    assert {row[:2]: row[2:4] for row in ranked} == degrees
    assert {row[:2]: row[4] for row in ranked} == pytest.approx(scores, rel=1e-9)


def test_entity_hops_match_breadth_first_search(spark, odd_tables):
    rows = read_tagged_titles(odd_tables)
    adjacency = compute_edge_weights(rows)
    title_counts = Counter(entity for row in rows for entity in set(row["names"]))
    frontier = {min(title_counts, key=lambda entity: (-title_counts[entity], entity))}
    visited, hops = dict.fromkeys(frontier, (0, None, None)), 0
    while frontier:
        hops += 1
        next_frontier = {
            dst for entity in frontier for dst in adjacency[entity]
        } - visited.keys()
        visited.update(
            {
                entity: (hops, *min(frontier & adjacency[entity].keys()))
                for entity in next_frontier
            }
        )
        frontier = next_frontier
    expected = [
        (*entity, *visited.get(entity, (None, None, None))) for entity in title_counts
    ]
    assert Counter(
        collect_sorted_rows(queries.entity_hops(spark, odd_tables))
    ) == Counter(expected)


def test_story_threads(spark, odd_tables):
    dated_rows = [row for row in read_tagged_titles(odd_tables) if row["published"]]
    rows = [row for row in dated_rows if len(set(row["names"])) > 1]
    roots = find_component_roots(
        (left["tag_id"], right["tag_id"])
        for left, right in combinations(rows, 2)
        if len(set(left["names"]) & set(right["names"])) > 1
        and abs(left["published"] - right["published"]) <= datetime.timedelta(hours=48)
    )
    stories = defaultdict(dict)
    for row in rows:
        stories[roots.get(row["tag_id"], row["tag_id"])][row["tag_id"]] = row[
            "published"
        ]
    expected = [
        (tag_id, story_id, len(times), min(times.values()), max(times.values()))
        for story_id, times in stories.items()
        for tag_id in times
    ]
    assert Counter(
        collect_sorted_rows(queries.story_threads(spark, odd_tables))
    ) == Counter(expected)


def check_communities(spark, data_dir: str) -> float:
    """Check the invariants of the community assignment and return its modularity."""
    adjacency = compute_edge_weights(read_tagged_titles(data_dir))
    result = collect_sorted_rows(queries.entity_communities(spark, data_dir))
    membership = {row[:2]: row[3] for row in result}
    sizes = Counter(membership.values())
    assert len(result) == len(adjacency)
    assert all(
        row[2:] == (adjacency[row[:2]].total(), row[3], sizes[row[3]]) for row in result
    )
    roots = find_component_roots(
        (entity, dst) for entity in adjacency for dst in adjacency[entity]
    )
    assert len({(membership[entity], roots[entity]) for entity in adjacency}) == len(
        sizes
    )

    volumes, internal_weight = Counter(), 0
    for entity, edges in adjacency.items():
        volumes[membership[entity]] += edges.total()
        internal_weight += sum(
            weight
            for dst, weight in edges.items()
            if membership[dst] == membership[entity]
        )
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def test_communities_on_edge_case_rows(spark, odd_tables):
    check_communities(spark, odd_tables)


def test_communities_have_high_modularity(spark):
    assert check_communities(spark, get_sample_data_dir("sf0.01")) > 0.6


def test_high_degree_hub_does_not_collapse_communities(spark, tmp_path):
    rows = read_tagged_titles(get_sample_data_dir("sf0.01"))
    for row in rows[::3]:
        row["ner"] = [*(row["ner"] or []), {"text": "Hub", "label": "PERSON"}]
    assert check_communities(spark, write_tables(tmp_path, tagged_titles=rows)) > 0.4


@pytest.mark.parametrize(
    "compute",
    [graphs.communities, lambda graph: graphs.page_rank(graph, iterations=10)],
    ids=["communities", "page_rank"],
)
def test_broadcast_limit_applies_across_all_iterations(spark, monkeypatch, compute):
    edges = [(a, b, 3) for clique in ("abc", "def") for a, b in combinations(clique, 2)]
    graph = graphs.Graph.from_links(
        create_df(spark, [*edges, ("c", "d", 1)], "a string, b string, weight bigint")
    )
    expected = dict(compute(graph).collect())
    original_store = graphs.Scratch.store
    plans = []

    def capture_plan_and_store(scratch, df):
        df.collect()
        plans.append(get_physical_plan(df).partition("== Initial Plan ==")[0])
        return original_store(scratch, df)

    monkeypatch.setattr(graphs.Scratch, "store", capture_plan_and_store)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 9 * graph.node_count)
    assert dict(compute(graph).collect()) == pytest.approx(expected, rel=0, abs=1e-12)
    assert plans and sum(plan.count("BroadcastHashJoin") for plan in plans) <= 9
