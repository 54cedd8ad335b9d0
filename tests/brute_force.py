"""Pure Python reference implementations for logic that SQL cannot express."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

import pyarrow.parquet as pq

from trendloom.recognition.mentions import NUMERIC_LABELS


def read_tagged_titles(data_dir: str) -> list[dict]:
    """Read tagged titles and add ``names``, a list of non-numeric ``(text, label)`` mentions."""
    rows = pq.read_table(f"{data_dir}/tagged_titles.parquet").to_pylist()
    for row in rows:
        tags = [(tag["text"], tag["label"]) for tag in row["ner"] or [] if tag]
        row["names"] = [
            tag for tag in tags if None not in tag and tag[1] not in NUMERIC_LABELS
        ]
    return rows


def compute_edge_weights(rows: Iterable[dict]) -> dict[tuple, Counter]:
    """Count the titles in which each pair of entities co-occurs, as an adjacency map."""
    weights = defaultdict(Counter)
    for row in rows:
        for src, dst in permutations(set(row["names"]), 2):
            weights[src][dst] += 1
    return dict(weights)


def find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
