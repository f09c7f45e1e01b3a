"""Directed proximity graph with robust pruning over the unit vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019), built in batches as in Manohar et al., "ParlayANN"
(2024). A graph is a matrix with one row of out-neighbours per node, padded with `NO_NODE`.
"""

from collections.abc import Iterator

import numpy as np

from indexwarden.llm.arrays import is_run_start, positions_in_run

NO_NODE = -1

# Number of searches per vectorised batch, and number of nodes each search expands per step.
SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4

_N_ENTRY_POINTS = 16
_BYTES_PER_GATHER = 1 << 18


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return it with a mask of entry points that together reach every node.

    Nodes are inserted in random order. A greedy search of the current graph finds candidate
    neighbours, pruning keeps a diverse subset, and reverse edges are added. Rows have a capacity of
    1.5 times `degree`, so adding a reverse edge rarely triggers another pruning.
    """
    vectors = vectors.astype(np.float32)
    graph = np.full((len(vectors), degree + degree // 2), NO_NODE, np.int32)
    order = np.random.default_rng(seed).permutation(len(vectors))
    n_inserted = 1
    while n_inserted < len(order):
        new_nodes = order[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, SEARCH_BATCH_SIZE)
        ]
        entry_points = order[: min(n_inserted, _N_ENTRY_POINTS)]
        candidates = beam_search(
            vectors, graph, entry_points, vectors[new_nodes], beam_width
        )
        graph[new_nodes, :degree] = robust_prune(
            vectors, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(vectors, graph, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    is_entry = ~_find_reachable_nodes(graph, order[:_N_ENTRY_POINTS])
    is_entry[order[:_N_ENTRY_POINTS]] = True
    return graph, is_entry


def beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, in no particular order.

    A search stops once every node in its beam has been expanded.
    """
    beam_width = max(beam_width, _EXPANSIONS_PER_STEP)
    active_queries = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_NODE] = seen[:, entry_points] = True
    nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    in_frontier = np.zeros(nodes.shape, bool)
    candidates = np.tile(entry_points, (len(queries), 1))
    candidate_scores = queries @ vectors[entry_points].T
    while len(active_queries):
        combined_scores = np.hstack([scores[active_queries], candidate_scores])
        row_starts = np.arange(len(combined_scores))[:, None] * combined_scores.shape[1]
        top_indices = (
            row_starts
            + np.argpartition(-combined_scores, beam_width - 1)[:, :beam_width]
        )
        scores[active_queries] = combined_scores.take(top_indices)
        nodes[active_queries] = np.hstack([nodes[active_queries], candidates]).take(
            top_indices
        )
        in_frontier[active_queries] = np.hstack(
            [in_frontier[active_queries], candidates != NO_NODE]
        ).take(top_indices)

        active_queries = np.flatnonzero(in_frontier.any(axis=1))
        distances = np.where(
            in_frontier[active_queries], -scores[active_queries], np.inf
        )
        slots_to_expand = np.argpartition(distances, _EXPANSIONS_PER_STEP - 1)[
            :, :_EXPANSIONS_PER_STEP
        ]
        unseen_neighbours = []
        for slot in slots_to_expand.T:
            neighbours = graph[nodes[active_queries, slot]]
            neighbours[~in_frontier[active_queries, slot]] = NO_NODE
            flat_indices = active_queries[:, None] * seen.shape[1] + neighbours
            unseen_neighbours.append(
                np.where(seen.take(flat_indices), NO_NODE, neighbours)
            )
            seen.ravel()[flat_indices], in_frontier[active_queries, slot] = True, False
        candidates = np.sort(np.hstack(unseen_neighbours))
        candidates = candidates[:, (candidates == NO_NODE).all(axis=0).sum() :]
        candidate_scores = _cosine_similarities(
            vectors, candidates, queries[active_queries]
        )
    return nodes


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's distinct candidates, nearest first.

    A candidate is occluded, and skipped, if a selected neighbour is closer to it than the node is.
    Remaining slots go to candidates for which no selected neighbour is closer by the relaxation
    factor `alpha`, which preserves some long-range edges.
    """
    distances = np.minimum(
        1 - _cosine_similarities(vectors, candidates, vectors[nodes]), 3
    )
    order = np.argsort(distances, axis=1)
    candidates, distances = (
        np.take_along_axis(a, order, axis=1) for a in (candidates, distances)
    )
    pairwise_cosines = np.empty((*candidates.shape, candidates.shape[1]), vectors.dtype)
    for rows, points in _gather_vectors(vectors, candidates):
        pairwise_cosines[rows] = points @ points.transpose(0, 2, 1).copy()
    occlusion = np.where(candidates == NO_NODE, np.inf, 0).astype(vectors.dtype)
    selected = np.full((len(nodes), degree), NO_NODE)
    n_selected = np.zeros(len(nodes), int)
    # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
    for limit in (1, alpha**2):
        while len(
            rows := np.flatnonzero(
                (occlusion.min(axis=1) <= limit) & (n_selected < degree)
            )
        ):
            nearest_index = (occlusion[rows] <= limit).argmax(axis=1)
            selected[rows, n_selected[rows]] = candidates[rows, nearest_index]
            n_selected[rows] += 1
            is_farther = np.arange(candidates.shape[1]) > nearest_index[:, None]
            distance_to_selected = np.maximum(
                1 - pairwise_cosines[rows, nearest_index], 1e-12
            )
            occlusion[rows] = np.maximum(
                occlusion[rows], is_farther * distances[rows] / distance_to_selected
            )
            occlusion[rows, nearest_index] = np.inf
    return selected


def _cosine_similarities(
    vectors: np.ndarray, node_lists: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each node's cosine similarity to its row's target, or -inf for `NO_NODE`."""
    cosines = np.empty(node_lists.shape, vectors.dtype)
    for rows, points in _gather_vectors(vectors, node_lists):
        cosines[rows] = (points @ targets[rows, :, None])[:, :, 0]
    return np.where(node_lists == NO_NODE, -np.inf, cosines)


def _gather_vectors(
    vectors: np.ndarray, node_lists: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their vectors in chunks small enough to fit in the CPU cache."""
    chunk_size = _BYTES_PER_GATHER // (node_lists.shape[1] * vectors[0].nbytes + 1) + 1
    for start in range(0, len(node_lists), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, vectors.take(node_lists[rows], axis=0, mode="clip")


def _add_reverse_edges(
    vectors: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    rows, columns = np.nonzero(graph[new_nodes] != NO_NODE)
    order = np.argsort(graph[new_nodes[rows], columns], kind="stable")
    sources = new_nodes[rows][order]
    targets = graph[new_nodes[rows], columns][order]
    slots = (graph[targets] != NO_NODE).sum(axis=1) + positions_in_run(
        is_run_start(targets)
    )
    targets, target_indices = np.unique(targets, return_inverse=True)
    capacity = graph.shape[1]
    adjacency = np.full((len(targets), max(capacity, slots.max()) + 1), NO_NODE)
    adjacency[:, :capacity], adjacency[target_indices, slots] = graph[targets], sources
    overflow_rows = np.flatnonzero(adjacency[:, capacity] != NO_NODE)
    for batch in np.array_split(
        overflow_rows, len(overflow_rows) // SEARCH_BATCH_SIZE + 1
    ):
        adjacency[batch, :degree] = robust_prune(
            vectors, targets[batch], adjacency[batch], degree, alpha
        )
        adjacency[batch, degree:] = NO_NODE
    graph[targets] = adjacency[:, :capacity]


def _find_reachable_nodes(graph: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(graph) + 1, bool)
    frontier = entry_points
    visited[NO_NODE] = True
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(graph[frontier])
        frontier = frontier[~visited[frontier]]
    return visited[:-1]
