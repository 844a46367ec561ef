"""Distance computation within a tile, pruning members that cannot be among a query's nearest."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds are relaxed by this tolerance so that rounding error never prunes a tie.
DISTANCE_TOLERANCE = 1e-8

# Sparse distances are rounded to nine decimals so that summation order cannot break a tie.
_ROUNDING_SCALE = 1e9
_CELLS_AT_ONCE = 2**19
# A term shared by more than 1 in N pairs is cheaper in a dense matrix than in an inverted index.
_COMMON_TERM_THRESHOLD = 300
_MAX_DENSE_CELLS = 2**23
_MAX_QUERY_BATCH_SIZE = 128
# Scores take far less memory than the postings or entries that the other steps handle.
_SCORES_PER_CELL = 8
_N_LANES = 64

# Query row indices, member row indices and squared distances in a tile, per batch of queries.
DistancePairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
# Takes a tile, its queries, its members and k. The pairs include each query's k nearest members,
# except those beyond the query's radius.
DistanceFunction = Callable[[pa.Table, np.ndarray, np.ndarray, int], DistancePairs]


def sparse_distances(
    tile: pa.Table, queries: np.ndarray, members: np.ndarray, k: int
) -> DistancePairs:
    """Yield candidate pairs of sparse vectors with their squared distances.

    Vectors must have norm 1 or 0, and are given as parallel lists of terms and positive values.
    """
    index = _SparseIndex(tile, queries, members, k)
    min_cost = max(
        len(members) // _SCORES_PER_CELL, _CELLS_AT_ONCE // _MAX_QUERY_BATCH_SIZE
    )
    for batch in _split_into_chunks(queries, np.maximum(index.work[queries], min_cost)):
        query_pos, member_idx = index.candidates(batch)
        yield batch[query_pos], member_idx, index.distances(
            batch, query_pos, member_idx
        )


class _SparseIndex:
    """Stores the members' common terms in a dense matrix and rare terms in an inverted index.

    Together they give all dot products in single precision. Only pairs within rounding error of a
    query's top ``k`` have their distance computed in double precision.
    """

    def __init__(
        self, tile: pa.Table, queries: np.ndarray, members: np.ndarray, k: int
    ):
        terms = tile["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        row_idx = terms.value_parent_indices().to_numpy()
        term_ids = encoded.indices.to_numpy()
        values = tile["values"].combine_chunks().flatten().to_numpy()
        self._k = k
        self._members = members
        self._n_lanes = max(_N_LANES, k)
        self._squares = np.sign(np.bincount(row_idx, values, len(tile)))
        self._zero_vectors = np.flatnonzero(self._squares[members] == 0)[:k]

        member_pos = np.full(len(tile), -1)
        is_query = np.zeros(len(tile), bool)
        member_pos[members], is_query[queries] = np.arange(len(members)), True
        member_pos = member_pos[row_idx]
        doc_freq = np.bincount(
            term_ids[member_pos >= 0], minlength=len(encoded.dictionary)
        )
        n_pairs = doc_freq * np.bincount(
            term_ids[is_query[row_idx]], minlength=len(doc_freq)
        )
        shared, doc_freq[n_pairs == 0] = np.flatnonzero(n_pairs[term_ids]), 0
        row_idx = row_idx[shared]
        member_pos = member_pos[shared]
        term_ids = term_ids[shared]
        values = values[shared]
        self._term, self._value = term_ids, values
        self._lengths = np.bincount(row_idx, minlength=len(tile))
        self._starts = np.cumsum(self._lengths) - self._lengths

        padded_width = -(-len(members) // self._n_lanes) * self._n_lanes
        common_terms = np.flatnonzero(
            n_pairs > len(queries) * len(members) // _COMMON_TERM_THRESHOLD + 1
        )
        common_terms = common_terms[
            np.argsort(-n_pairs[common_terms])[: _MAX_DENSE_CELLS // padded_width]
        ]
        self._column = np.full(len(doc_freq), -1)
        self._column[common_terms], doc_freq[common_terms] = (
            np.arange(len(common_terms)),
            0,
        )
        columns = self._column[term_ids]
        dense_entries = np.flatnonzero((member_pos >= 0) & (columns >= 0))
        self._common = np.zeros((len(common_terms), padded_width), np.float32)
        self._common[columns[dense_entries], member_pos[dense_entries]] = values[
            dense_entries
        ]

        postings = np.flatnonzero((member_pos >= 0) & (columns < 0))
        postings = postings[_stable_argsort(term_ids[postings].astype(np.int64))]
        self._posted_seat = member_pos[postings]
        self._posted_value = values[postings].astype(np.float32)
        self._first_posting = np.cumsum(doc_freq) - doc_freq
        self._n_postings = doc_freq
        self.work = np.bincount(row_idx, doc_freq[term_ids], len(tile)).astype(np.int64)
        self.work += self._lengths * _MAX_QUERY_BATCH_SIZE

    def candidates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in ``queries`` and the members that may be among their ``k`` nearest."""
        scores, k = self._products(queries), self._k
        # The maxima of k lanes are k distinct members, so no neighbour scores below all of them.
        lane_maxima = scores.reshape(len(queries), -1, self._n_lanes).max(axis=1)
        thresholds = np.partition(lane_maxima, -k, axis=1)[:, -k]
        thresholds *= 1 - 2 * np.finfo(np.float32).eps * (self._lengths[queries] + 4)
        thresholds = np.maximum(thresholds - DISTANCE_TOLERANCE, 0)
        is_candidate = scores > thresholds[:, None]
        # Members that share no terms with a query are tied, so keep the first k.
        is_candidate[thresholds == 0, :k] = True
        is_candidate[:, self._zero_vectors] = True
        query_pos, member_pos = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        return query_pos, self._members[member_pos]

    def distances(
        self, queries: np.ndarray, query_pos: np.ndarray, member_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each candidate pair's rounded squared distance, which is the same in every tile."""
        entries, row_idx = _expand_ranges(self._starts[queries], self._lengths[queries])
        columns = np.zeros(len(self._column), np.int32)
        columns[self._term[entries]] = np.arange(1, len(entries) + 1)
        query_matrix = np.zeros((len(queries), len(entries) + 1))
        query_matrix[row_idx, columns[self._term[entries]]] = self._value[entries]
        products = np.empty(len(query_pos))
        for pairs in _split_into_chunks(
            np.arange(len(query_pos)), self._lengths[member_idx]
        ):
            member_entries, pair_idx = _expand_ranges(
                self._starts[member_idx[pairs]], self._lengths[member_idx[pairs]]
            )
            query_values = query_matrix[
                query_pos[pairs][pair_idx], columns[self._term[member_entries]]
            ]
            products[pairs] = np.bincount(
                pair_idx, query_values * self._value[member_entries], len(pairs)
            )
        sq_norm_sums = self._squares[queries[query_pos]] + self._squares[member_idx]
        return (
            np.rint(np.abs(sq_norm_sums - 2 * products) * _ROUNDING_SCALE)
            / _ROUNDING_SCALE
        )

    def _products(self, queries: np.ndarray) -> np.ndarray:
        """Compute query-member dot products, zero-padded to a multiple of the lane count."""
        entries, query_pos = _expand_ranges(
            self._starts[queries], self._lengths[queries]
        )
        term_ids = self._term[entries]
        values = self._value[entries].astype(np.float32)
        # Rare terms have column -1, so they are written to an extra last column that is discarded.
        query_matrix = np.zeros((len(queries), len(self._common) + 1), np.float32)
        query_matrix[query_pos, self._column[term_ids]] = values
        scores = query_matrix[:, :-1] @ self._common
        counts = self._n_postings[term_ids]
        postings = np.repeat(
            self._first_posting[term_ids] - (np.cumsum(counts) - counts), counts
        )
        postings += np.arange(len(postings))
        flat_idx = np.repeat(
            query_pos * scores.shape[1], counts
        ) + self._posted_seat.take(postings)
        products = np.repeat(values, counts) * self._posted_value.take(postings)
        np.add.at(scores.reshape(-1), flat_idx, products)
        return scores


def dense_distances(
    tile: pa.Table, queries: np.ndarray, members: np.ndarray, k: int
) -> DistancePairs:
    """Yield candidate pairs of equal-length dense vectors with their squared distances.

    Pairs are pruned using lower bounds computed with a matrix product.
    """
    points = as_matrix(tile["values"])
    centred = points - np.median(points[members], axis=0)
    # A matrix product is fast but imprecise. Shrinking the norms slightly makes it a lower bound.
    sq_norms = (1 - 1e-12) * np.einsum("ij,ij->i", centred, centred)
    left = np.column_stack([-2 * centred, sq_norms, np.ones(len(tile))])
    right = np.column_stack([centred, np.ones(len(tile)), sq_norms])[members].T

    def compute_sq_distances(
        query_idx: np.ndarray, member_idx: np.ndarray
    ) -> np.ndarray:
        return ((points[query_idx] - points[member_idx]) ** 2).sum(axis=-1)

    radii = tile["radius"].to_numpy()
    batch_size = max(1, _CELLS_AT_ONCE // len(members))
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        lower_bounds = left[batch] @ right
        candidates = members[np.argpartition(lower_bounds, k - 1, axis=1)[:, :k]]
        radius = np.minimum(
            compute_sq_distances(batch[:, None], candidates).max(axis=1), radii[batch]
        )
        query_pos, member_pos = np.nonzero(lower_bounds <= radius[:, None])
        yield batch[query_pos], members[member_pos], compute_sq_distances(
            batch[query_pos], members[member_pos]
        )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _split_into_chunks(items: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into chunks that fit in memory, given each item's size in ``cell_counts``."""
    return np.split(
        items, np.flatnonzero(np.diff(np.cumsum(cell_counts) // _CELLS_AT_ONCE)) + 1
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast, stable ``argsort`` of small integers by packing each key with its index."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices in the given ranges, and the range that each index belongs to."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_idx))
        + (starts - (np.cumsum(lengths) - lengths))[range_idx],
        range_idx,
    )
