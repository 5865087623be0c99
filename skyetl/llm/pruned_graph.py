"""Robust-pruned graph (Subramanya et al., 2019), built and searched by one task per shard.

Node insertions and searches are batched and vectorized with NumPy.
All distances are squared Euclidean distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_ENTRY_POINTS = 32
_EXPANDED_PER_STEP = 4
_COMPONENTS_PER_BATCH = 1 << 14
_COMPONENTS_IN_CACHE = 1 << 15
_FLOAT32_SAFE_LIMIT = 1e9
_EXPANDED = 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters: maximum out-degree, beam width and pruning relaxation factor (alpha)."""

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def _downcast_if_safe(vectors: np.ndarray) -> np.ndarray:
    """Downcast to float32 to halve memory traffic, if the cast is lossless and squared values stay in range."""
    magnitudes = np.abs(vectors).max(axis=1)
    if (
        1 / _FLOAT32_SAFE_LIMIT < magnitudes.min()
        and magnitudes.max() < _FLOAT32_SAFE_LIMIT
    ):
        downcast = vectors.astype(np.float32)
        return downcast if np.array_equal(downcast, vectors) else vectors
    return vectors


def _cumcount_sorted(values: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal values. Expects small, sorted, non-negative integers."""
    counts = np.bincount(values)
    return np.arange(len(values)) - (counts.cumsum() - counts)[values]


def _encode_beam_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack entries into integers that sort by distance: its high 32 bits, the node id, and an ``_EXPANDED`` bit."""
    return distances.astype(np.float64).view(np.int64) >> 32 << 32 | nodes << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    """Extract node ids from beam entries. Empty entries decode to ``NO_NODE``."""
    return entries.astype(np.int32) >> 1


def _expand_nearest(beam: np.ndarray) -> np.ndarray:
    """Mark the nearest unexpanded entries in each query's beam as expanded and return their nodes."""
    query_idx, slots = np.nonzero(beam & _EXPANDED == 0)
    positions = _cumcount_sorted(query_idx)
    query_idx, slots, positions = (
        values[positions < _EXPANDED_PER_STEP]
        for values in (query_idx, slots, positions)
    )
    beam[query_idx, slots] |= _EXPANDED
    nodes = np.full((len(beam), _EXPANDED_PER_STEP), NO_NODE, np.int32)
    nodes[query_idx, positions] = _decode_beam_nodes(beam[query_idx, slots])
    return nodes


@dataclass
class PrunedGraph:
    """A graph of distinct vectors, with adjacency lists padded with ``NO_NODE`` and search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, params: GraphParams) -> PrunedGraph:
        """Build a graph with every node reachable, inserting the medoid first and the rest in seeded random order."""
        order = np.random.default_rng(0).permutation(len(vectors))
        medoid = np.square(vectors - vectors.mean(axis=0)).sum(axis=1).argmin()
        order = np.append(medoid, order[order != medoid])
        # Nodes may accumulate up to twice the maximum degree before they are pruned again.
        graph = cls(
            _downcast_if_safe(vectors),
            np.full((len(vectors), 2 * params.degree), NO_NODE, np.int32),
            order[:1],
        )
        num_inserted = 1
        while num_inserted < len(order):
            nodes = order[
                num_inserted : num_inserted
                + min(1 + num_inserted // 8, graph.batch_size)
            ]
            graph._insert(nodes, params)
            num_inserted += len(nodes)
            graph.entries = order[: min(num_inserted, _ENTRY_POINTS)]
        graph._prune_again(
            np.flatnonzero(graph.edges[:, params.degree] != NO_NODE), params
        )
        graph.vectors, graph.edges = vectors, graph.edges[:, : params.degree]
        graph._enter_unreachable()
        return graph

    @property
    def batch_size(self) -> int:
        """Number of searches per batch, reduced for high-dimensional vectors to bound memory use."""
        return int(np.clip(_COMPONENTS_PER_BATCH // self.vectors.shape[1], 8, 256))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, returning each query's ``beam_width`` best nodes (nearest first) and its expanded nodes."""
        num_queries = len(queries)
        stride = len(self.vectors) + 1
        # Each (query, node) pair is encoded as one flat index. A query's first index is reserved for NO_NODE.
        unvisited = np.ones(num_queries * stride, bool)
        unvisited[::stride] = False
        beam = np.full((num_queries, beam_width), _EMPTY_ENTRY)
        expansion_history = []
        active = np.arange(num_queries)
        candidates = np.tile(self.entries, (num_queries, 1))
        while len(active):
            flat_idx = (candidates + (active * stride - NO_NODE)[:, None]).ravel()
            flat_idx = np.sort(flat_idx.compress(unvisited.take(flat_idx)))
            flat_idx = flat_idx.compress(np.diff(flat_idx, prepend=-1) != 0)
            unvisited[flat_idx] = False
            query_idx = flat_idx // stride
            nodes = flat_idx - query_idx * stride + NO_NODE

            positions = _cumcount_sorted(query_idx)
            new_entries = np.full(
                (num_queries, positions.max(initial=0) + 1), _EMPTY_ENTRY
            )
            new_entries[query_idx, positions] = _encode_beam_entries(
                self._distances(queries, query_idx, nodes), nodes
            )
            beam[active] = np.sort(
                np.hstack([beam[active], new_entries[active]]), axis=1
            )[:, :beam_width]

            expanded = _expand_nearest(beam)
            expansion_history.append(expanded)
            active = np.flatnonzero(expanded[:, 0] != NO_NODE)
            candidates = self.edges[expanded[active]]
            candidates[expanded[active] == NO_NODE] = NO_NODE
            candidates = candidates.reshape(
                len(active), _EXPANDED_PER_STEP * self.edges.shape[1]
            )
        return _decode_beam_nodes(beam), np.hstack(expansion_history)

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the squared distance of each (query, node) pair, in chunks that fit in the CPU cache."""
        distances = np.empty(len(nodes))
        chunk_size = max(_COMPONENTS_IN_CACHE // queries.shape[1], 1)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = self.vectors.take(nodes[chunk], axis=0)
            diffs -= queries.take(query_idx[chunk], axis=0)
            distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def _insert(self, nodes: np.ndarray, params: GraphParams) -> None:
        self._prune(
            nodes, self.search(self.vectors[nodes], params.build_beam)[1], params
        )
        rows, slots = np.nonzero(self.edges[nodes] != NO_NODE)
        sources = self.edges[nodes[rows], slots]
        by_source = np.argsort(sources, kind="stable")
        sources = sources[by_source]
        targets = nodes[rows[by_source]]
        while len(sources):
            # Add reverse edges, at most ``degree`` per node per iteration, as pruning only guarantees that much room.
            positions = _cumcount_sorted(sources)
            in_batch = positions < params.degree
            batch_sources = sources[in_batch]
            positions = positions[in_batch]
            self._prune_again(
                np.unique(
                    batch_sources[self.edges[batch_sources, -1 - positions] != NO_NODE]
                ),
                params,
            )
            self.edges[
                batch_sources,
                (self.edges[batch_sources] != NO_NODE).sum(axis=1) + positions,
            ] = targets[in_batch]
            sources = sources[~in_batch]
            targets = targets[~in_batch]

    def _prune_again(self, nodes: np.ndarray, params: GraphParams) -> None:
        for start in range(0, len(nodes), self.batch_size):
            batch = nodes[start : start + self.batch_size]
            self._prune(batch, self.edges[batch], params)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
    ) -> None:
        """Connect each node to its nearest candidates, skipping any that are much closer to a selected neighbour.

        Edges that pass strict pruning are selected first, so that a dense cluster cannot exhaust the
        degree limit. The relaxed rule fills the remaining slots.
        """
        rows = np.arange(len(nodes))
        distances = self._distances(
            self.vectors, nodes.repeat(candidates.shape[1]), candidates.ravel()
        )
        distances = distances.reshape(candidates.shape).astype(self.vectors.dtype)
        nearest_first = rows[:, None], np.argsort(distances, axis=1)
        candidates = candidates[nearest_first]
        distances = distances[nearest_first]
        diffs = self.vectors.take(candidates, axis=0)
        diffs -= self.vectors[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)

        strict_mask = candidates != NO_NODE
        relaxed_mask = candidates != NO_NODE
        neighbours = np.full((len(nodes), self.edges.shape[1]), NO_NODE, np.int32)
        for slot in range(params.degree):
            selected = strict_mask.argmax(axis=1)
            selected = np.where(
                strict_mask[rows, selected], selected, relaxed_mask.argmax(axis=1)
            )
            neighbours[:, slot] = np.where(
                relaxed_mask[rows, selected], candidates[rows, selected], NO_NODE
            )
            strict_mask[rows, selected] = relaxed_mask[rows, selected] = False
            distances_to_selected = (
                distances
                + distances[rows, selected, None]
                - 2 * dot_products[rows, selected]
            )
            strict_mask &= distances_to_selected > distances
            relaxed_mask &= distances_to_selected * params.relaxation**2 > distances
        self.edges[nodes] = neighbours

    def _enter_unreachable(self) -> None:
        """Add entry points until every node is reachable, since pruning can remove a node's last incoming edge."""
        visited = np.zeros(len(self.vectors) + 1, bool)
        visited[NO_NODE] = True
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~visited[frontier]]
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)
