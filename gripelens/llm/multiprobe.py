"""P-stable locality-sensitive hashing (LSH) tables and multi-probe bucket ordering.

Each hash is ``floor((a . x + b) / width)`` for a Gaussian ``a`` (Datar et al., 2004). A neighbour
outside the query's bucket is most likely just across the boundaries closest to the query, so buckets
are probed in order of the sum of squared distances to the boundaries crossed (Lv et al., 2007).
"""

import math

import numpy as np

# Assumes unit vectors. The collision probability is per hash, for unrelated vectors at this width.
_BUCKET_WIDTH = 3.0
_RANDOM_COLLISION_PROBABILITY = 0.63
_TARGET_BUCKET_SIZE = 16


class HashTables:
    """``n_tables`` LSH tables keyed by ``n_hashes`` hashes each. Zero hashes gives one bucket each."""

    def __init__(
        self, dimensions: int, n_tables: int, n_hashes: int, max_probes: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.dimensions = dimensions
        self.n_tables = n_tables
        self.n_hashes = n_hashes
        self._directions = (
            rng.standard_normal((dimensions, n_tables * n_hashes)) / _BUCKET_WIDTH
        )
        self._shifts = rng.random((n_tables, n_hashes))
        # A bucket key is a random linear combination of its hashes, so perturbing a hash by one
        # changes the key by that hash's factor.
        self._factors = rng.integers(2**63, size=(n_tables, n_hashes))
        self._salts = rng.integers(2**63, size=n_tables)
        self._crossings = _build_perturbation_sets(
            n_hashes, 2 * math.ceil(max_probes / n_tables)
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each table."""
        return self._keys(np.floor(self._project(vectors)))

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return up to ``n_probes`` buckets per unit vector across all tables, lowest cost first."""
        slots, offsets = np.divmod(self._project(vectors), 1)
        distances = np.minimum(offsets, 1 - offsets)
        order = np.argsort(distances, axis=2)
        distances = np.take_along_axis(distances, order, 2)
        deltas = np.take_along_axis(
            np.where(offsets < 0.5, -self._factors, self._factors), order, 2
        )
        costs = np.concatenate([distances, 1 - distances], 2) ** 2 @ self._crossings.T
        keys = (
            self._keys(slots)[..., None]
            + np.concatenate([deltas, -deltas], 2) @ self._crossings.T
        )
        top_indices = np.argsort(costs.reshape(len(vectors), -1), axis=1)[:, :n_probes]
        return np.take_along_axis(keys.reshape(len(vectors), -1), top_indices, 1)

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        projections = vectors @ self._directions
        return projections.reshape(len(vectors), *self._shifts.shape) + self._shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self._factors).sum(axis=2) + self._salts


def max_useful_hashes(n_vectors: int) -> int:
    """Return the hashes per key needed to reach the target bucket size for unrelated vectors."""
    target_probability = _TARGET_BUCKET_SIZE / max(n_vectors, _TARGET_BUCKET_SIZE)
    return math.ceil(math.log(target_probability, _RANDOM_COLLISION_PROBABILITY))


def _build_perturbation_sets(n_hashes: int, n_sets: int) -> np.ndarray:
    """Return the ``n_sets`` perturbation sets with the lowest expected cost, as binary rows.

    The columns are the near boundaries of the hashes, nearest first, then their far boundaries.
    """
    choices = np.zeros((1, 0), int)
    costs = np.zeros(1)
    for rank in range(1, n_hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
        far_cost = 1 - rank / (n_hashes + 1) + near_cost
        candidate_costs = (costs[:, None] + [0, near_cost, far_cost]).ravel()
        best = np.argsort(candidate_costs, kind="stable")[:n_sets]
        choices = np.column_stack([choices[best // 3], best % 3])
        costs = candidate_costs[best]
    return np.hstack([choices == 1, choices == 2]).astype(np.int64)
