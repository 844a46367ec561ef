"""Search all earlier occurrences of a frequent min-hash without an all-pairs comparison.

An occurrence (a "holder") is represented by its context: the shingles around the min-hash,
zero-padded beyond the ends of the text. A run is a sliding window of ``rule.width`` shingles.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gripelens.llm import arrays
from gripelens.llm.passages import PassageRule

_ROWS_PER_STEP = 256
_ENTRIES_PER_STEP = 2**17


def find_sources(
    doc_keys: np.ndarray, contexts: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int]]:
    """Yield (row, source row) index pairs for ``contexts`` sorted by ascending ``doc_keys``.

    A passage begins and ends with shared shingles, so a run's source is an earlier context that
    contains both its endpoints: a near-duplicate if there is one, otherwise the most similar, with
    which the run may still be part of a longer passage. Contexts that differ only in shingles that
    occur nowhere else are represented by the earliest.
    """
    if doc_keys[0] == doc_keys[-1]:
        return
    _, codes, counts = np.unique(contexts, return_inverse=True, return_counts=True)
    is_repeated = (counts[codes] > 1) & (contexts != 0)
    first_row_by_context, distinct_rows = {}, []
    for row in np.flatnonzero(
        _both_ends_flagged(is_repeated, rule.width).any(axis=1)
    ).tolist():
        first = first_row_by_context.setdefault(
            (contexts[row] * is_repeated[row]).tobytes(), row
        )
        if doc_keys[first] < doc_keys[row]:
            yield row, first
        else:
            distinct_rows.append(row)
    if len(distinct_rows) > 1:
        codes = codes[distinct_rows].astype(np.int32)
        is_padding = contexts[distinct_rows] == 0
        codes[is_padding] = len(counts) + np.arange(is_padding.sum())
        for row, source in _search_sources(doc_keys[distinct_rows], codes, rule):
            yield distinct_rows[row], distinct_rows[source]


def _search_sources(
    doc_keys: np.ndarray, codes: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int]]:
    """Scan each shingle's earlier postings in growing chunks until every run is resolved.

    An unread context can only share shingles whose posting list is not exhausted. A run is thus
    resolved once it has a near-duplicate, or once too few such shingles remain to beat its best
    match.
    """
    width = rule.width
    n_earlier = doc_keys.searchsorted(doc_keys)
    exact_matches, needs_search = _find_exact_runs(n_earlier, codes, rule)
    yield from exact_matches
    index = _InvertedIndex(codes, width)
    pending_rows = (needs_search.any(axis=1) * n_earlier).nonzero()[0]
    for start in range(0, len(pending_rows), _ROWS_PER_STEP):
        rows = pending_rows[start : start + _ROWS_PER_STEP]
        cursors, ends = index.lists(rows, n_earlier[rows])
        is_pending = needs_search[rows] & _both_ends_flagged(cursors < ends, width)
        sizes = index.sizes(rows, is_pending)
        chunk_size = 1
        best_scores = np.full(is_pending.shape, -1.0)
        sources = np.full(is_pending.shape, -1)
        while len(active := is_pending.any(axis=1).nonzero()[0]):
            n_to_read = np.minimum(ends[active] - cursors[active], chunk_size)
            for query_ids, candidates in index.holders(
                active, cursors[active], n_to_read
            ):
                scores = index.similarities(
                    rows[query_ids], candidates, is_pending[query_ids], sizes[query_ids]
                )
                _update_best_matches(
                    best_scores, sources, query_ids, candidates, scores
                )

            cursors[active] += n_to_read
            is_unread = cursors[active] < ends[active]
            chunk_size = 2 * chunk_size
            n_unread = is_unread.cumsum(axis=1)
            n_unread = (
                n_unread[:, width - 1 :]
                - (n_unread - is_unread)[:, : is_pending.shape[1]]
            )
            max_overlap = np.minimum(n_unread, sizes[active])
            cutoff = np.minimum(
                max_overlap / (2 * sizes[active] - max_overlap), rule.min_similarity
            )
            is_pending[active] &= _both_ends_flagged(is_unread, width) & (
                best_scores[active] < cutoff
            )
        is_new = sources >= 0
        is_new[:, 1:] &= sources[:, 1:] != sources[:, :-1]
        yield from set(
            zip(rows[is_new.nonzero()[0]].tolist(), sources[is_new].tolist())
        )


class _InvertedIndex:
    """Sorted posting lists per shingle, storing its first flat index in each row of ``codes``."""

    def __init__(self, codes: np.ndarray, width: int):
        self._codes = codes
        self._width = width
        self._length = codes.shape[1]
        self._keys = codes.astype(np.int64) << 32
        entries = np.sort(self._keys.ravel() | np.arange(codes.size))
        rows = entries.astype(np.uint32) // self._length
        is_first = arrays.run_start_mask(entries >> 32, rows)
        self._entries = np.append(entries[is_first], 2**63 - 1)
        self._has_repeats = np.zeros(len(codes), bool)
        self._has_repeats[rows[~is_first]] = True

    def lists(
        self, rows: np.ndarray, n_earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the earlier postings for each shingle of ``rows``."""
        keys = self._keys[rows]
        limits = n_earlier[:, None] * self._length
        return self._entries.searchsorted(keys), self._entries.searchsorted(
            keys | limits
        )

    def sizes(self, rows: np.ndarray, is_pending: np.ndarray) -> np.ndarray:
        """Count the distinct shingles in each pending run of ``rows``."""
        sizes = np.full(is_pending.shape, self._width)
        row, run = np.nonzero(is_pending & self._has_repeats[rows, None])
        if len(row):
            sizes[row, run] = _n_distinct(self._runs(rows[row], run))
        return sizes

    def holders(
        self, query_ids: np.ndarray, cursors: np.ndarray, n_to_read: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Read ``n_to_read`` postings per list and yield sorted (query, candidate) pairs in batches."""
        counts = n_to_read.sum(axis=1)
        step = _ENTRIES_PER_STEP // int(counts.max()) + 1
        for batch in (
            slice(start, start + step) for start in range(0, len(query_ids), step)
        ):
            entries = self._entries[
                arrays.concat_ranges(cursors[batch].ravel(), n_to_read[batch].ravel())
            ]
            candidates = entries.astype(np.uint32) // self._length
            pairs = np.sort(query_ids[batch].repeat(counts[batch]) << 32 | candidates)
            pairs = pairs[arrays.run_start_mask(pairs)]
            for start in range(0, len(pairs), _ROWS_PER_STEP):
                yield np.divmod(pairs[start : start + _ROWS_PER_STEP], 2**32)

    def similarities(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        is_pending: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the Jaccard similarity for each pair and run.

        The value is -1 unless the run is pending and the candidate contains both its endpoints.
        """
        width, n_runs = self._width, is_pending.shape[1]
        lookup_keys = self._keys[rows] | candidates[:, None] * self._length
        positions = self._entries[self._entries.searchsorted(lookup_keys)] - lookup_keys
        is_shared = positions < self._length
        is_eligible = is_pending & _both_ends_flagged(is_shared, width)
        # Without repeats, a shingle is shared only in the runs that cover both of its positions.
        is_near = is_shared & (abs(positions - np.arange(self._length)) < width)
        pair, left = np.nonzero(is_near & is_eligible.any(axis=1)[:, None])
        right = positions[pair, left]
        pair_offsets = pair * n_runs
        n_bins = is_pending.size + 1
        starts = pair_offsets + np.maximum(np.maximum(left, right) - width + 1, 0)
        ends = pair_offsets + np.minimum(np.minimum(left, right) + 1, n_runs)
        deltas = np.bincount(starts, minlength=n_bins) - np.bincount(
            ends, minlength=n_bins
        )
        overlap = deltas[:-1].cumsum().reshape(is_pending.shape)
        similarity = np.where(is_eligible, overlap / (2 * width - overlap), -1.0)
        has_repeats = self._has_repeats[rows] | self._has_repeats[candidates]
        if has_repeats.any():
            pair, run = np.nonzero(is_eligible & has_repeats[:, None])
            left = self._runs(rows[pair], run)
            right = self._runs(candidates[pair], run)
            union = _n_distinct(np.hstack([left, right]))
            similarity[pair, run] = (
                sizes[pair, run] + _n_distinct(right) - union
            ) / union
        return similarity

    def _runs(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sliding_window_view(self._codes, self._width, axis=1)[rows, starts]


def _update_best_matches(
    best_scores: np.ndarray,
    sources: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Update each run's best score and source in place, breaking ties by earliest candidate."""
    pair, run = np.nonzero(scores > best_scores[rows])
    flat_indices = rows[pair] * best_scores.shape[1] + run
    scores = scores[pair, run]
    np.maximum.at(best_scores.ravel(), flat_indices, scores)
    is_best = scores == best_scores.ravel()[flat_indices]
    sources.ravel()[flat_indices] = np.iinfo(sources.dtype).max
    np.minimum.at(sources.ravel(), flat_indices[is_best], candidates[pair[is_best]])


def _find_exact_runs(
    n_earlier: np.ndarray, codes: np.ndarray, rule: PassageRule
) -> tuple[set[tuple[int, int]], np.ndarray]:
    """Return (row, earlier row) pairs with an identical run, and a mask of runs left to search.

    A run that contains the min-hash several times belongs to the context of the leftmost one, and
    identical runs within a document are searched once, so repetitive text yields few runs.
    """
    centre = codes.shape[1] // 2
    prefix_counts = np.zeros((len(codes), codes.shape[1] + 1), np.int32)
    np.cumsum(codes == codes[:, centre, None], axis=1, out=prefix_counts[:, 1:])
    starts = np.arange(codes.shape[1] - rule.width + 1)
    stops = np.where(starts <= centre, centre, starts + rule.width)
    rows, runs = np.nonzero(prefix_counts[:, starts] == prefix_counts[:, stops])
    digests = rule.digests(arrays.splitmix64(codes.astype(np.uint64)))[rows, runs]
    _, first_indices, digest_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    earliest = rows[first_indices][digest_ids]
    is_duplicate = earliest < n_earlier[rows]
    dedup_keys = (n_earlier[rows] * len(first_indices) + digest_ids) * len(
        starts
    ) + runs
    unique_indices = np.unique(dedup_keys, return_index=True)[1]
    needs_search = np.zeros((len(codes), len(starts)), bool)
    needs_search[rows[unique_indices], runs[unique_indices]] = ~is_duplicate[
        unique_indices
    ]
    duplicates = unique_indices[is_duplicate[unique_indices]]
    return (
        set(zip(rows[duplicates].tolist(), earliest[duplicates].tolist())),
        needs_search,
    )


def _both_ends_flagged(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether the first and last shingles are both flagged, for each run of ``width``."""
    return flags[..., : flags.shape[-1] - width + 1] & flags[..., width - 1 :]


def _n_distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)
