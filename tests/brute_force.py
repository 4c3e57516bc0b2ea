"""Brute-force reference implementations of the distributed algorithms."""

import itertools

import numpy as np


def connected_components(groups) -> dict:
    """Map each non-isolated node to the smallest node in its connected component."""
    components: list[set] = []
    for group in map(set, groups):
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    return {
        node: min(component)
        for component in components
        if len(component) > 1
        for node in component
    }


def page_rank(groups) -> list[tuple]:
    """Return (node, degree, PageRank) tuples, using power iteration on a dense transition matrix."""
    nodes = sorted(set(itertools.chain(*groups)))
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for group in groups:
        for src, dst in itertools.permutations(group, 2):
            weights[index[src], index[dst]] += 1
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        ranks = ranks @ transitions
    return list(zip(nodes, np.count_nonzero(weights, axis=1).tolist(), ranks.tolist()))


def assert_top_k_matches(actual: dict, sets_by_id: dict, partners: int) -> None:
    """Assert that each ID's (other ID, rank, similarity) rows match the all-pairs Jaccard top-k, up to ties."""
    for set_id, items in sets_by_id.items():
        similarity = {
            other_id: len(items & other) / len(items | other)
            for other_id, other in sets_by_id.items()
            if items & other
        }
        similarity.pop(set_id, None)
        top_scores = sorted(
            (score for score in similarity.values() if score >= 0.5), reverse=True
        )[:partners]
        rows = sorted(actual.get(set_id, []), key=lambda row: (-row[2], row[0]))
        assert [row[1:] for row in rows] == list(enumerate(top_scores, start=1))
        assert [
            similarity[other_id] for other_id in dict.fromkeys(row[0] for row in rows)
        ] == top_scores
