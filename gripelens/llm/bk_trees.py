"""BK-trees over 64-bit fingerprints, built and searched one level at a time."""

from typing import NamedTuple

import numpy as np

from gripelens.llm.arrays import concat_ranges

# Edge keys are parent * _EDGE_STRIDE + distance, leaving room for distances 0-64 +/- the radius.
_EDGE_STRIDE = 256


class Forest(NamedTuple):
    """One BK-tree per bucket, with children keyed by Hamming distance to their parent."""

    fingerprints: np.ndarray
    buckets: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Build one BK-tree per bucket, equivalent to inserting ``fingerprints`` in order."""
    bucket_ids, roots, tree_indices = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    nodes = np.arange(len(fingerprints))
    parents = roots[tree_indices]
    edges, children = [], []
    while len(nodes):
        is_pending = nodes != parents
        nodes = nodes[is_pending]
        parents = parents[is_pending]
        edge_keys = parents * _EDGE_STRIDE + _hamming_distances(
            fingerprints[nodes], fingerprints[parents]
        )
        new_edges, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(nodes[first_indices])
        parents = nodes[first_indices][edge_indices]
    edges = np.concatenate(edges)
    children = np.concatenate(children)
    order = np.argsort(edges)
    return Forest(fingerprints, bucket_ids, roots, edges[order], children[order])


def search_radius(
    forest: Forest, buckets: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with every fingerprint in its bucket within Hamming distance ``radius``.

    By the triangle inequality, only edges within ``radius`` of the query's distance to a node can
    lead to a match.
    """
    nodes = forest.roots[np.searchsorted(forest.buckets, buckets)]
    matched_queries, neighbours = [], []
    while len(nodes):
        distances = _hamming_distances(queries, forest.fingerprints[nodes])
        matched_queries.append(queries[distances <= radius])
        neighbours.append(forest.fingerprints[nodes[distances <= radius]])
        edge_keys = nodes * _EDGE_STRIDE + distances
        starts = np.searchsorted(forest.edges, edge_keys - radius)
        counts = np.searchsorted(forest.edges, edge_keys + radius, "right") - starts
        queries = np.repeat(queries, counts)
        nodes = forest.children[concat_ranges(starts, counts)]
    return np.concatenate(matched_queries), np.concatenate(neighbours)


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
