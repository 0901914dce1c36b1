"""Array-backed hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Layer 0 contains every node, and each higher layer contains the first ``1 / degree`` of the nodes below it. Nodes are
in random order, so this gives the usual random level assignment while each node keeps the same index on every layer.
A layer is an adjacency array with one row per node, padded with -1. Searches are batched so each step is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import concat_ranges

_SEARCH_BATCH_SIZE = 256


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, neighbours per node) for each layer, from the bottom up."""
    shapes = [(n_nodes, 2 * degree)]
    while n_nodes := n_nodes // degree:
        shapes.append((n_nodes, degree))
    return shapes


def _best(
    nodes: np.ndarray, cosines: np.ndarray, k: int, *extra_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (nodes, cosines, *extra_arrays)
    ]


@dataclass
class SmallWorld:
    """An HNSW graph over unit vectors. Node 0 is on every layer and is the entry point for all searches."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph by inserting nodes in batches, each no larger than the graph built so far."""
        graph = cls(
            vectors,
            [
                np.full(shape, -1, np.int32)
                for shape in layer_shapes(len(vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, _SEARCH_BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, degree, beam)
            n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each unit query vector, nearest first and padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nearest = self._walk(
                self.layers[level], queries, nearest[:, 0], 1 if level else beam
            )
        return nearest

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0, (self.vectors[nodes] @ queries[:, :, None])[:, :, 0], -np.inf
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer until the ``beam`` nearest candidates have all been expanded."""
        nodes = np.full((len(queries), beam), -1)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        frontier = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), dtype=bool)
        visited[np.arange(len(queries)), entry_points] = visited[:, -1] = True
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            nearest = frontier[active].argmax(axis=1)
            frontier[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            neighbours = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True
            nodes[active], cosines[active], frontier[active] = _best(
                np.hstack([nodes[active], neighbours]),
                np.hstack(
                    [cosines[active], self._cosines(queries[active], neighbours)]
                ),
                beam,
                np.hstack([frontier[active], neighbours >= 0]),
            )
        return nodes

    def _select(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours for each base node with the HNSW heuristic.

        Candidates closer to the base node than to any already selected neighbour are preferred, which preserves the
        edges between clusters.
        """
        nodes, cosines = _best(
            candidates,
            self._cosines(self.vectors[base_nodes], candidates),
            candidates.shape[1],
        )
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        selected = nodes >= 0
        for rank in range(nodes.shape[1]):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return np.take_along_axis(
            nodes, np.argsort(~selected, axis=1, kind="stable")[:, :k], axis=1
        )

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Connect new nodes to their nearest neighbours among the search results and earlier nodes in the batch."""
        vectors = self.vectors[batch]
        entry_points = np.zeros(len(batch), np.int64)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest = self._walk(
                layer, vectors, entry_points, max(beam, degree) if len(new_nodes) else 1
            )
            entry_points = nearest[:, 0]
            if len(new_nodes):
                new_vecs = vectors[: len(new_nodes)]
                nearest = nearest[: len(new_nodes)]
                is_earlier = new_nodes < new_nodes[:, None]
                candidates = np.hstack([nearest, np.where(is_earlier, new_nodes, -1)])
                cosines = np.hstack(
                    [
                        self._cosines(new_vecs, nearest),
                        np.where(is_earlier, new_vecs @ new_vecs.T, -np.inf),
                    ]
                )
                layer[new_nodes, :degree] = self._select(
                    new_nodes, _best(candidates, cosines, nearest.shape[1])[0], degree
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, pruning any neighbour list that exceeds the maximum degree."""
        row, slot = np.nonzero(layer[new_nodes] >= 0)
        targets = layer[new_nodes[row], slot]
        max_degree = layer.shape[1]
        base_nodes, n_added = np.unique(targets, return_counts=True)
        n_existing = (layer[base_nodes] >= 0).sum(axis=1)
        candidates = np.hstack(
            [layer[base_nodes], np.full((len(base_nodes), n_added.max()), -1)]
        )
        sources = new_nodes[row[np.argsort(targets, kind="stable")]]
        candidates[
            np.repeat(np.arange(len(base_nodes)), n_added),
            concat_ranges(n_existing, n_added),
        ] = sources
        layer[base_nodes], n_total = candidates[:, :max_degree], n_existing + n_added
        overflow_idx = np.argsort(n_total)[(n_total <= max_degree).sum() :]
        for start in range(0, len(overflow_idx), _SEARCH_BATCH_SIZE):
            batch = overflow_idx[start : start + _SEARCH_BATCH_SIZE]
            layer[base_nodes[batch]] = self._select(
                base_nodes[batch], candidates[batch, : n_total[batch].max()], max_degree
            )
