"""Batched construction and search of a directed nearest-neighbour graph over one shard's unit vectors.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node" (2019).
Each row of `edges` is a node's adjacency list, padded with NO_NODE. The metric is cosine distance.
"""

from dataclasses import dataclass

import numpy as np

from restframe.llm.ragged import run_start_mask, position_in_run

NO_NODE = -1
SEARCH_BATCH_SIZE = 128

# A beam entry packs distance, node id and an expanded flag into one int64, so a single sort orders the beam.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: out-degree, search beam width and pruning relaxation factor (1 means no relaxation)."""

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2


def find_entry_node(vectors: np.ndarray) -> int:
    """Return the node closest to the centroid, used as the search entry point."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_node: int,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `width` nearest nodes found for each query, sorted by distance, and the nodes it expanded.

    Each iteration expands the nearest unexpanded node in every beam.
    """
    query_indices = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_node, NO_NODE]] = True
    beams = np.full((len(queries), width + edges.shape[1]), _EMPTY_ENTRY)
    beams[:, 0] = _pack_beam_entries(queries @ vectors[entry_node], entry_node)
    expanded = []
    while True:
        beam_slots = (beams[:, :width] & 1).argmin(axis=1)
        nearest = beams[query_indices, beam_slots]
        if not len(rows := np.flatnonzero(nearest & 1 == 0)):
            return _unpack_beam_nodes(beams[:, :width]), np.column_stack(expanded)
        beams[query_indices, beam_slots] |= 1
        expanded.append(np.where(nearest & 1, NO_NODE, _unpack_beam_nodes(nearest)))
        neighbours = edges[expanded[-1][rows]]
        unseen_rows, slots = np.nonzero(~seen[rows[:, None], neighbours])
        nodes = neighbours[unseen_rows, slots]
        rows = rows[unseen_rows]
        seen[rows, nodes] = True
        similarities = np.einsum(
            "ij,ij->i", vectors.take(nodes, axis=0), queries.take(rows, axis=0)
        )
        beams[rows, width + slots] = _pack_beam_entries(similarities, nodes)
        beams.sort(axis=1)


def _pack_beam_entries(similarities: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return np.abs(1 - similarities).view(np.int32).astype(np.int64) << 32 | 2 * nodes


def _unpack_beam_nodes(entries: np.ndarray) -> np.ndarray:
    """Extract node ids from packed beam entries. Empty entries map to NO_NODE."""
    return entries.astype(np.int32) >> 1


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from its row of candidates, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node, which diversifies edge
    directions. A second pass fills the remaining slots using the same rule, relaxed by `config.relaxation`.
    """
    candidates = np.sort(candidates, axis=1)
    invalid = (np.diff(candidates, axis=1, prepend=NO_NODE) == 0) | (
        candidates == nodes[:, None]
    )
    distances = np.where(
        invalid, np.inf, 1 - (vectors[candidates] @ vectors[nodes, :, None])[:, :, 0]
    )
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : max((~invalid).sum(axis=1).max(), 1)
    ]
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ np.ascontiguousarray(
        candidate_vectors.swapaxes(1, 2)
    )

    edges = np.full((len(nodes), config.degree), NO_NODE, np.int32)
    degrees = np.zeros(len(nodes), np.int64)
    distance_to_selected = np.full(distances.shape, np.inf, np.float32)
    # Cosine distance is half the squared Euclidean distance for unit vectors, so square the factor too.
    for factor in (1.0, config.relaxation**2):
        while True:
            eligible = factor * distance_to_selected > distances
            if not len(
                rows := np.flatnonzero(eligible.any(axis=1) & (degrees < config.degree))
            ):
                break
            selected = eligible[rows].argmax(axis=1)
            edges[rows, degrees[rows]] = candidates[rows, selected]
            degrees[rows] += 1
            distances[rows, selected] = np.inf
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, selected]
            )
    return edges


def build_graph(vectors: np.ndarray, config: GraphConfig, seed: int = 0) -> np.ndarray:
    """Build adjacency lists of up to `config.degree` pruned edges, plus a ring edge that keeps all nodes reachable.

    Nodes are inserted in batches of increasing size. For each node, search the current graph for its vector,
    prune the expanded nodes to select its neighbours, and add reverse edges from those neighbours.
    """
    entry_node = find_entry_node(vectors)
    shuffled = np.random.default_rng(seed).permutation(len(vectors))
    order = np.append(entry_node, shuffled[shuffled != entry_node])
    # Extra capacity lets a node accumulate several reverse edges before it must be pruned again.
    edges = np.full((len(vectors), config.degree * 3 // 2), NO_NODE, np.int32)
    n_inserted = 1
    while len(
        nodes := order[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, SEARCH_BATCH_SIZE)
        ]
    ):
        _, expanded = beam_search(
            vectors, edges, entry_node, vectors[nodes], config.beam
        )
        edges[nodes, : config.degree] = robust_prune(vectors, nodes, expanded, config)
        _add_reverse_edges(vectors, edges, nodes, config)
        n_inserted += len(nodes)
    nodes_to_prune = np.flatnonzero((edges != NO_NODE).sum(axis=1) > config.degree)
    _prune_into(edges, vectors, nodes_to_prune, edges[nodes_to_prune], config)
    pruned = edges[:, : config.degree]
    ring = np.roll(order, -1)[np.argsort(order), None].astype(np.int32)
    return np.hstack(
        [pruned, np.where((pruned == ring).any(axis=1, keepdims=True), NO_NODE, ring)]
    )


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, config: GraphConfig
) -> None:
    rows, slots = np.nonzero(edges[nodes] != NO_NODE)
    target_order = np.argsort(targets := edges[nodes[rows], slots], kind="stable")
    sources = nodes[rows[target_order]]
    targets = targets[target_order]
    is_run_start = run_start_mask(targets)
    capacity = edges.shape[1]
    targets = targets[is_run_start]
    target_indices = np.cumsum(is_run_start) - 1
    slots = (edges[targets] != NO_NODE).sum(axis=1)[target_indices] + position_in_run(
        is_run_start
    )
    candidates = np.full(
        (len(targets), max(slots.max(), capacity) + 1), NO_NODE, np.int32
    )
    candidates[:, :capacity] = edges[targets]
    candidates[target_indices, slots] = sources
    edges[targets] = candidates[:, :capacity]
    over_capacity = candidates[:, capacity] != NO_NODE
    _prune_into(
        edges, vectors, targets[over_capacity], candidates[over_capacity], config
    )


def _prune_into(
    edges: np.ndarray,
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    config: GraphConfig,
) -> None:
    edges[nodes] = NO_NODE
    for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        edges[nodes[batch], : config.degree] = robust_prune(
            vectors, nodes[batch], candidates[batch], config
        )
