"""A flat, robustly pruned proximity graph over the unit vectors of one shard (Subramanya et al., "DiskANN", 2019).

Queries are searched in batches, so all work is vectorized. Per-query nodes are passed as two parallel arrays: query
indices in ascending order and the corresponding node ids.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackterm.llm.vectors import chunk_slices, paired_dot_products, ranks_within_groups

NO_NODE = -1
BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4

Pairs = tuple[np.ndarray, np.ndarray]


class Graph(NamedTuple):
    """CSR adjacency lists of unbounded degree. Node ``i`` has neighbours ``targets[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def undirected(
        cls, sources: np.ndarray, targets: np.ndarray, n_nodes: int
    ) -> Graph:
        edges = np.sort(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        sources, targets = np.divmod(
            edges[np.diff(edges, prepend=NO_NODE) > 0], n_nodes
        )
        return cls(np.searchsorted(sources, np.arange(n_nodes + 1)), targets)

    def neighbours(self, query_idx: np.ndarray, nodes: np.ndarray) -> Pairs:
        degrees = self.offsets[nodes + 1] - self.offsets[nodes]
        edge_idx = np.arange(degrees.sum()) + np.repeat(
            self.offsets[nodes + 1] - degrees.cumsum(), degrees
        )
        return np.repeat(query_idx, degrees), self.targets[edge_idx]


def medoid(points: np.ndarray) -> int:
    return int(np.argmax(points @ points.mean(axis=0)))


def medoid_entry_points(
    points: np.ndarray, n_queries: int, extra_entries: Pairs
) -> Pairs:
    """Return the entry points for ``n_queries`` queries: the medoid plus any ``extra_entries``."""
    query_idx = np.concatenate([np.arange(n_queries), extra_entries[0]])
    order = np.argsort(query_idx, kind="stable")
    return (
        query_idx[order],
        np.concatenate([np.full(n_queries, medoid(points)), extra_entries[1]])[order],
    )


def greedy_search(
    points: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    entry_points: Pairs,
    beam_width: int,
) -> Pairs:
    """Run a beam search, returning each query's ``beam_width`` nearest visited nodes and their similarities."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros(len(queries) * len(points), np.int32)
    nodes = np.full((len(queries), beam_width), NO_NODE)
    similarities = np.full(nodes.shape, -np.inf, points.dtype)
    is_open = np.zeros(nodes.shape, bool)
    query, node = entry_points
    while len(query):
        flat_idx = query * len(points) + node
        unvisited = np.flatnonzero(visited[flat_idx] == 0)
        # Deduplicate nodes reached more than once in a step: only one write to each index survives.
        visited[flat_idx[unvisited]] = unvisited + 1
        unvisited = unvisited[visited[flat_idx[unvisited]] == unvisited + 1]
        query, node = query[unvisited], node[unvisited]
        scores = paired_dot_products(queries, points, query, node)
        is_closer = scores > similarities[query, -1]
        query, slot = query[is_closer], beam_width + ranks_within_groups(
            query[is_closer]
        )

        pad_width = [(0, 0), (0, slot.max(initial=beam_width) + 1 - beam_width)]
        nodes = np.pad(nodes, pad_width, constant_values=NO_NODE)
        is_open = np.pad(is_open, pad_width)
        similarities = np.pad(similarities, pad_width, constant_values=-np.inf)
        nodes[query, slot], similarities[query, slot], is_open[query, slot] = (
            node[is_closer],
            scores[is_closer],
            True,
        )
        top_k = np.argsort(-similarities, axis=1)[:, :beam_width]
        nodes = nodes[rows, top_k]
        similarities = similarities[rows, top_k]
        is_open = is_open[rows, top_k]

        query, slot = np.nonzero(
            is_open & (is_open.cumsum(axis=1) <= _EXPANDED_PER_STEP)
        )
        is_open[query, slot] = False
        query, node = graph.neighbours(query, nodes[query, slot])
    return nodes, similarities


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
):
    """Select up to ``degree`` neighbours per node by repeatedly taking the nearest unpruned candidate.

    Selecting a neighbour removes it and prunes every candidate that is ``alpha`` times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    candidate_vectors = points[candidates]
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    distances = np.maximum(
        1 - np.einsum("ijk,ik->ij", candidate_vectors, points[nodes]), 0
    )
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        selected = candidates[rows, nearest]
        neighbours[:, slot] = np.where(
            distances[rows, nearest] < np.inf, selected, NO_NODE
        )
        distances[
            (alpha**2 * pairwise_dist[rows, nearest] < distances)
            | (candidates == selected[:, None])
        ] = np.inf
    return neighbours


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the adjacency lists: one row of neighbours per node, padded with ``NO_NODE``.

    Starting from a random graph, each of two passes searches for every node along edges in both directions and
    updates its neighbours from the results.
    """
    adjacency = np.random.default_rng(seed).integers(
        len(points), size=(len(points), degree)
    )
    for _ in range(2):
        sources, slots = np.nonzero(adjacency != NO_NODE)
        graph = Graph.undirected(sources, adjacency[sources, slots], len(points))
        for batch in chunk_slices(len(points), BATCH_SIZE):
            nodes = np.arange(batch.start, batch.stop)
            entry_points = medoid_entry_points(
                points, len(nodes), (nodes - batch.start, nodes)
            )
            candidates, _ = greedy_search(
                points, graph, points[batch], entry_points, beam_width
            )
            adjacency[batch] = robust_prune(
                points, nodes, np.hstack([candidates, adjacency[batch]]), degree, alpha
            )
    return adjacency


def range_search(
    points: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    entry_points: Pairs,
    beam_width: int,
    min_similarity: float,
) -> Pairs:
    """Return the nodes found for each query with a similarity of at least ``min_similarity``.

    A greedy search finds the initial matches. A breadth-first search then expands every node in range, so the number
    of results is not limited by the beam width.
    """
    nodes, similarities = greedy_search(
        points, graph, queries, entry_points, beam_width
    )
    query, slot = np.nonzero(similarities >= min_similarity)
    frontier = np.zeros((len(queries), len(points)), bool)
    frontier[query, nodes[query, slot]] = True
    in_range = frontier.copy()
    visited = frontier.copy()
    while frontier.any():
        active = np.flatnonzero(frontier.any(axis=1))
        expanded = np.flatnonzero(frontier.any(axis=0))
        edges = np.zeros((len(expanded), len(points)), np.float32)
        edges[graph.neighbours(np.arange(len(expanded)), expanded)] = 1
        row, node = np.nonzero(
            (frontier[active][:, expanded].astype(np.float32) @ edges > 0)
            & ~visited[active]
        )
        query = active[row]
        visited[query, node] = True
        frontier[:] = False
        frontier[query, node] = (
            paired_dot_products(queries, points, query, node) >= min_similarity
        )
        in_range |= frontier
    return np.nonzero(in_range)
