"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Follows Malkov and Yashunin (2018), with insertions and queries batched so that NumPy can vectorise
them. The vectors must be in random order: each layer is then a prefix of the one below, and node 0
is the entry point.
"""

from dataclasses import dataclass

import numpy as np

from gripelens.llm.arrays import concat_ranges, run_offsets

NO_NODE = -1

_BATCH = 256
_STEPS_PER_BEAM = 12
_DESCENT_BEAM = 2

# A beam entry bit-packs its distance, node and expanded flag, so entries sort by distance.
_EMPTY = np.iinfo(np.int64).max


@dataclass
class Graph:
    """Single-precision vectors and per-layer adjacency lists, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph by inserting the vectors in batches.

        Each node selects up to ``degree`` neighbours, and has room for as many reverse links.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes
        ]
        graph = cls(vectors.astype(np.float32), layers)
        n_inserted = 1
        while n_inserted < len(vectors):
            end = min(n_inserted + min(n_inserted, _BATCH), len(vectors))
            graph._insert(np.arange(n_inserted, end), degree, beam)
            n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int, hints: np.ndarray) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query. A hint is an extra entry point."""
        queries = queries.astype(np.float32)
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entries = self._search_layer(
                layer, queries, entries, max(_DESCENT_BEAM, beam // 8)
            )
        return self._search_layer(
            self.layers[0], queries, np.column_stack([entries, hints]), beam
        )

    def surroundings(
        self, queries: np.ndarray, nodes: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Search breadth-first from ``nodes`` through nodes within ``min_cosine`` of any query.

        Links are followed in both directions. This finds an entire dense cluster, even if it is
        much larger than the beam width.
        """
        links = self.layers[0]
        queries = queries.astype(np.float32)
        # The extra last slot is for the NO_NODE sentinel.
        is_visited, is_near, is_queued = np.zeros((3, len(links) + 1), bool)
        is_visited[NO_NODE] = is_queued[nodes] = True
        while len(frontier := np.flatnonzero(is_queued & ~is_visited)):
            is_visited[frontier] = True
            is_near[frontier] = (self.vectors[frontier] @ queries.T).max(
                axis=1
            ) >= min_cosine
            is_queued[links[is_near[:-1]]] = True
            is_queued[:-1] |= is_near[links].any(axis=1)
        return np.flatnonzero(is_near)

    def _search_layer(
        self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's nearest unexpanded nodes until none remain."""
        is_visited = np.zeros((len(queries), len(links) + 1), bool)
        is_visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam), _EMPTY)
        nodes_per_step = -(-beam // _STEPS_PER_BEAM)
        active = np.arange(len(queries))
        candidates = entries
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~is_visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            is_visited[query_ids, nodes] = True
            pairs = (queries.take(query_ids, axis=0), self.vectors.take(nodes, axis=0))
            distances = (2 - np.einsum("ij,ij->i", *pairs)).view(np.int32)
            packed = np.full(candidates.shape, _EMPTY)
            packed[is_new] = distances.astype(np.int64) << 32 | nodes << 1
            best = np.sort(np.hstack([beams[active], packed]), axis=1)[:, :beam]

            is_unexpanded = best & 1 == 0
            is_selected = is_unexpanded & (
                np.cumsum(is_unexpanded, axis=1) <= nodes_per_step
            )
            beams[active] = best | is_selected
            is_active = is_selected.any(axis=1)
            selected = _decode_nodes(
                np.sort(np.where(is_selected, best, _EMPTY)[is_active], axis=1)[
                    :, :nodes_per_step
                ]
            )
            active = active[is_active]
            candidates = np.where(
                selected[..., None] == NO_NODE, NO_NODE, links[selected]
            )
            candidates = candidates.reshape(
                len(active), nodes_per_step * links.shape[1]
            )
        return _decode_nodes(beams)

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[nodes]
        entries = np.zeros((len(nodes), 1), np.int32)
        for links in reversed(self.layers):
            layer_nodes = nodes[nodes < len(links)]
            layer_beam = beam if len(layer_nodes) else _DESCENT_BEAM
            entries = self._search_layer(links, queries, entries, layer_beam)
            if len(layer_nodes):
                # The batch is not in the graph yet, so add in-batch nearest neighbours explicitly.
                vectors = queries[: len(layer_nodes)]
                batch_neighbours = layer_nodes[
                    np.argsort(-vectors @ vectors.T, axis=1)[:, :degree]
                ]
                candidates = np.hstack([entries[: len(layer_nodes)], batch_neighbours])
                links[layer_nodes, :degree] = self._diverse(
                    layer_nodes, candidates, degree
                )
                self._link_back(links, layer_nodes, degree)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse links to the new nodes, pruning any adjacency list that overflows."""
        rows, columns = np.nonzero(links[new_nodes] != NO_NODE)
        neighbours = links[new_nodes[rows], columns]
        order = np.argsort(neighbours, kind="stable")
        bounds = run_offsets(neighbours[order])
        targets = neighbours[order][bounds[:-1]]
        counts = np.diff(bounds).clip(max=degree)
        reverse_links = np.full((len(targets), degree), NO_NODE, np.int32)
        sources = new_nodes[rows[order]][concat_ranges(bounds[:-1], counts)]
        reverse_links[np.arange(degree) < counts[:, None]] = sources
        merged = _deduplicate_nodes(np.hstack([links[targets], reverse_links]))
        overflows = merged[:, 2 * degree] != NO_NODE
        merged[overflows, :degree] = self._diverse(
            targets[overflows], merged[overflows], degree
        )
        merged[overflows, degree:] = NO_NODE
        links[targets] = merged[:, : 2 * degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any closer to a selected one than to the node."""
        vectors = self.vectors[candidates]
        cosines = (vectors @ self.vectors[nodes][..., None])[..., 0]
        cosines[(candidates == NO_NODE) | (candidates == nodes[:, None])] = -np.inf
        pair_cosines = vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), degree), NO_NODE, np.int32)
        for i in range(degree):
            best = cosines.argmax(axis=1)
            has_candidate = cosines[rows, best] > -np.inf
            selected[:, i] = np.where(has_candidate, candidates[rows, best], NO_NODE)
            is_pruned = (pair_cosines[rows, best] > cosines) | (
                candidates == selected[:, i, None]
            )
            cosines[is_pruned] = -np.inf
        return selected


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row, padding the end with ``NO_NODE``."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes, axis=1)[:, ::-1]
