"""Hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Vectors must be in random order, since each layer holds the first ``1 / DEGREE`` of the layer below.
Insertions and searches are vectorized over batches.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwise.llm.arrays import concat_ranges, lengths_to_offsets

DEGREE = 16
NO_NODE = -1

_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 2
_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_FLOOD_FILL_MARGIN = 0.02


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph. ``layers[level][node]`` is a node's adjacency list, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build the graph, inserting the vectors of the highest layers first."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        shapes = [
            (size, DEGREE if level else 2 * DEGREE)
            for level, size in enumerate(layer_sizes)
        ]
        graph = cls(vectors, [np.full(shape, NO_NODE, np.int32) for shape in shapes])
        num_inserted = 1
        for size in reversed(layer_sizes):
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(size, 2 * num_inserted, num_inserted + _BATCH_SIZE),
                )
                graph._insert(batch)
                num_inserted += len(batch)
        return graph

    @classmethod
    def from_rows(
        cls, vectors: np.ndarray, links: np.ndarray, offsets: np.ndarray
    ) -> "SmallWorld":
        """Reconstruct a graph from the ``links`` and ``offsets`` returned by ``rows``."""
        lengths = np.diff(offsets)
        bounds = [0, *range(2 * DEGREE, lengths[0] + 1, DEGREE)]
        layers = [
            links[offsets[:-1][lengths >= stop, None] + np.arange(start, stop)]
            for start, stop in zip(bounds, bounds[1:])
        ]
        return cls(vectors, layers)

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Serialize the adjacency lists of all layers as a flat array and per-node offsets."""
        nodes = np.concatenate(
            [np.indices(layer.shape)[0].ravel() for layer in self.layers]
        )
        links = np.concatenate([layer.ravel() for layer in self.layers])
        return links[nodes.argsort(kind="stable")], lengths_to_offsets(
            np.bincount(nodes)
        )

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the matches found with cosine similarity >= ``threshold``.

        Beam search finds the nearest nodes, then a flood fill expands through all sufficiently
        similar neighbors, so the number of matches per query is unbounded. Final similarities
        are computed in double precision. If the beam width covers the whole graph, the search
        falls back to exact brute force.
        """
        num_nodes = len(self.vectors)
        if beam_width >= num_nodes:
            return queries @ self.vectors.T >= threshold
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            layer_beam_width = _DESCENT_BEAM_WIDTH if level else beam_width
            nearest, similarities = self._search(
                queries, nearest, level, layer_beam_width
            )
        query_indices, ranks = np.nonzero(
            similarities >= threshold - _FLOOD_FILL_MARGIN
        )
        frontier = [query_indices * num_nodes + nearest[query_indices, ranks]]
        visited, match_mask = np.zeros((2, len(queries) * num_nodes), bool)
        visited[frontier[0]] = True
        adjacency, offsets = self._undirected
        while frontier:
            pairs = frontier.pop()
            if len(pairs) > _PAIR_BATCH_SIZE:
                frontier += np.array_split(pairs, 2)
            elif len(pairs):
                query_indices, nodes = np.divmod(pairs, num_nodes)
                exact_similarities = np.einsum(
                    "ij,ij->i", queries[query_indices], self.vectors[nodes]
                )
                match_mask[pairs] = exact_similarities >= threshold
                should_expand = exact_similarities >= threshold - _FLOOD_FILL_MARGIN
                query_indices = query_indices[should_expand]
                nodes = nodes[should_expand]
                degrees = offsets[nodes + 1] - offsets[nodes]
                neighbors = adjacency[concat_ranges(offsets[nodes], degrees)]
                next_pairs = np.repeat(query_indices * num_nodes, degrees) + neighbors
                frontier.append(np.unique(next_pairs[~visited[next_pairs]]))
                visited[frontier[-1]] = True
        return match_mask.reshape(-1, num_nodes)

    @cached_property
    def _rough(self) -> np.ndarray:
        """The vectors in single precision, which is sufficient for graph traversal."""
        return self.vectors.astype(np.float32)

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer's undirected adjacency lists in CSR form (neighbors, offsets)."""
        num_nodes = len(self.vectors)
        nodes, slots = np.nonzero(self.layers[0] != NO_NODE)
        neighbors = self.layers[0][nodes, slots].astype(np.int64)
        edges = np.union1d(nodes * num_nodes + neighbors, neighbors * num_nodes + nodes)
        return edges % num_nodes, lengths_to_offsets(
            np.bincount(edges // num_nodes, minlength=num_nodes)
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self._rough.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, similarities)

    def _search(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search a layer best-first; return each query's ranked nearest nodes and similarities."""
        layer = self.layers[level]
        queries = queries.astype(np.float32)
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :beam_width]
        similarities = self._cosines(queries, nodes)
        unexplored = nodes != NO_NODE
        # The extra last column is indexed by the NO_NODE (-1) padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexplored.any(axis=1))):
            best = unexplored[active].argmax(axis=1)
            unexplored[active, best] = False
            neighbors = layer[nodes[active, best]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            merged = np.hstack(
                [similarities[active], self._cosines(queries[active], neighbors)]
            )
            order = np.argsort(-merged, axis=1)[:, :beam_width]
            order += np.arange(len(active))[:, None] * merged.shape[1]
            similarities[active] = merged.take(order)
            nodes[active] = np.hstack([nodes[active], neighbors]).take(order)
            unexplored[active] = np.hstack(
                [unexplored[active], neighbors != NO_NODE]
            ).take(order)
        return nodes, similarities

    def _insert(self, batch: np.ndarray) -> None:
        """Connect a batch of same-level nodes to their nearest neighbors in the graph and batch."""
        queries = self._rough[batch]
        batch_similarities = queries @ queries.T
        np.fill_diagonal(batch_similarities, -np.inf)
        batch_neighbors = batch[
            np.argsort(-batch_similarities, axis=1)[:, : min(DEGREE, len(batch) - 1)]
        ]
        nearest = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            in_layer = batch[0] < len(layer)
            beam_width = _BUILD_BEAM_WIDTH if in_layer else _DESCENT_BEAM_WIDTH
            nearest, _ = self._search(queries, nearest, level, beam_width)
            if in_layer:
                layer[batch, :DEGREE] = self._diverse(
                    batch, np.hstack([nearest, batch_neighbors]), DEGREE
                )
                self._link_back(layer, batch)

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning adjacency lists that overflow."""
        rows, slots = np.nonzero(layer[batch] != NO_NODE)
        new_nodes = batch[rows]
        neighbors = layer[batch[rows], slots]
        needs_reverse_edge = (layer[neighbors] != new_nodes[:, None]).all(axis=1)
        new_nodes = new_nodes[needs_reverse_edge]
        neighbors = neighbors[needs_reverse_edge]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self._rough[new_nodes], self._rough[neighbors]),
                neighbors,
            )
        )
        nodes, group_starts, group_indices = np.unique(
            neighbors[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - group_starts[group_indices]
        new_candidates = np.full((len(nodes), DEGREE), NO_NODE, np.int32)
        new_candidates[group_indices[ranks < DEGREE], ranks[ranks < DEGREE]] = (
            new_nodes[order][ranks < DEGREE]
        )
        max_degree = layer.shape[1]
        candidates = np.sort(np.hstack([layer[nodes], new_candidates]), axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows_to_prune = overflow_rows[start : start + _BATCH_SIZE]
            layer[nodes[rows_to_prune]] = self._diverse(
                nodes[rows_to_prune], candidates[rows_to_prune], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbors nearest first, skipping candidates closer to one already selected.

        This diversity heuristic preserves edges that lead out of dense clusters.
        """
        similarities = self._cosines(self._rough[nodes], candidates)
        vectors = self._rough.take(candidates, axis=0)
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), max_degree), NO_NODE, np.int32)
        for slot in range(max_degree):
            best = similarities.argmax(axis=1)
            has_candidate = similarities[rows, best] > -np.inf
            selected[has_candidate, slot] = candidates[rows, best][has_candidate]
            similarities[
                (vectors @ vectors[rows, best, :, None])[:, :, 0] > similarities
            ] = -np.inf
            similarities[rows, best] = -np.inf
        return selected
