"""Near-duplicate criteria for passages, and verification of candidate matches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from gripelens.llm import arrays
from gripelens.llm.stretches import Overlap, compute_overlap

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAIRS_PER_STEP = 2**14
# Up to this many chains, comparing shingle sets directly is cheaper than pruning first.
_CHAIN_COUNT_THRESHOLD = 8
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


class MatchResult(NamedTuple):
    """Matched passages as (start, end, similarity), with offsets in words."""

    passages: list[tuple[int, int, float]]


@dataclass(frozen=True)
class PassageRule:
    """Minimum length and shingle-set Jaccard similarity for near-duplicate passages.

    Text is split on ASCII whitespace, with A-Z lowercased. Two windows of ``min_words`` become a
    candidate pair if all ``band_hashes`` MinHash values match in any of the LSH ``bands``.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a window of ``min_words``."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hash of the shingle starting at each word."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        count = max(0, len(word_hashes) - self.shingle_words + 1)
        hashes = word_hashes[:count]
        for shift in range(1, self.shingle_words):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + count]
        return hashes ^ (hashes >> 32)

    def passages(
        self, shingles: np.ndarray, source: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return (start, end, similarity) for each passage with a near-duplicate in ``source``.

        A passage either consists of similar windows of ``min_words`` or is similar as a whole, even
        if windows spanning an edit are not. Passages may overlap. Both inputs are 32-bit shingles.
        """
        if min(len(shingles), len(source)) < self.width:
            return []
        overlap = compute_overlap(shingles, source)
        starts = overlap.stretches.starts
        ends = overlap.stretches.ends + self.shingle_words - 1
        if not len(starts):
            return []
        chains = list(self._similar_chains(overlap))
        word_spans = zip(starts.tolist(), ends.tolist())
        exact = [
            (start, end, 1.0)
            for start, end in word_spans
            if end - start >= self.min_words
        ]
        # No window can extend a chain covering all segments, or score higher than an exact match.
        if exact and chains and chains[0][:2] == (starts[0], ends[-1]):
            return [*exact, *chains]
        return [*self._similar_runs(overlap), *chains]

    def _similar_chains(self, overlap: Overlap) -> Iterator[tuple[int, int, float]]:
        """Yield the longest similar chain starting at each segment, if it extends the coverage.

        A chain spans consecutive matching segments (``overlap.stretches``). Gaps are limited only
        by the similarity threshold. Shingle counts prune most chains; the rest are compared as sets.
        """
        starts, ends, positions, offsets = (
            column.tolist() for column in overlap.stretches
        )
        src_starts = [positions[offset] for offset in offsets[:-1]]
        src_ends = [
            pos + end - start for pos, start, end in zip(src_starts, starts, ends)
        ]

        def iter_candidates(
            first: int, lasts: np.ndarray, *counts: np.ndarray
        ) -> Iterator[tuple]:
            # The alignment is unambiguous when each segment has a single source position.
            if offsets[lasts[0] + 1] - offsets[first] == lasts[0] + 1 - first:
                for last in lasts[:_CHAIN_COUNT_THRESHOLD].tolist():
                    yield last, src_starts[first], src_ends[last]
                    bounds = min(src_starts[first : last + 1]), max(
                        src_ends[first : last + 1]
                    )
                    if bounds != (src_starts[first], src_ends[last]):
                        yield last, *bounds
                lasts = lasts[_CHAIN_COUNT_THRESHOLD:]
            if len(lasts):
                yield from self._hopeful_counterparts(overlap, first, lasts, *counts)

        n_covered = 0
        for first, is_candidate, sizes, shared in self._hopeful_chains(overlap):
            lasts = is_candidate[n_covered:].nonzero()[0]
            if not len(lasts):
                continue
            for last, low, high in iter_candidates(
                first, lasts[::-1] + n_covered, sizes, shared
            ):
                # The source span must also meet the minimum passage length, so widen it if needed.
                low = min(low, len(overlap.source) - self.width)
                src_span = slice(low, max(high, low + self.width))
                similarity = _jaccard(
                    overlap, slice(starts[first], ends[last]), src_span
                )
                if similarity >= self.min_similarity:
                    yield starts[first], ends[last] + self.shingle_words - 1, similarity
                    n_covered = last + 1
                    break
            if n_covered == len(ends):
                return

    def _hopeful_chains(self, overlap: Overlap) -> Iterator[tuple]:
        """Yield each segment that starts a chain with enough shared shingles, plus three arrays.

        Indexed by last segment, they hold the candidate mask and distinct and shared shingle counts.
        """
        starts = overlap.stretches.starts
        ends = overlap.stretches.ends
        if ends[-1] - starts[0] < self.width:
            return
        covered = arrays.lengths_to_offsets(ends - starts)
        repeats = (overlap.previous[: ends[-1]] >= starts[0]).nonzero()[0]
        batch_size = _PAIRS_PER_STEP // len(ends) + 1
        for offset in range(0, len(ends), batch_size):
            batch = slice(offset, offset + batch_size)
            sizes = ends - starts[batch, None]
            shared = covered[1:] - covered[:-1][batch, None]
            is_long_enough = sizes >= self.width
            if len(repeats):
                n_firsts = starts[batch].searchsorted(
                    overlap.previous[repeats], "right"
                )
                cells = n_firsts * len(ends) + ends.searchsorted(repeats, "right")
                sizes -= _count_repeats_in_chains(cells, *sizes.shape)
                shared -= _count_repeats_in_chains(
                    cells[overlap.n_places[repeats] > 0], *sizes.shape
                )
            is_candidate = is_long_enough & (
                shared / np.maximum(sizes, 1) >= self.min_similarity
            )
            if np.count_nonzero(is_candidate) > _CHAIN_COUNT_THRESHOLD:
                is_candidate[is_candidate] = self._may_fit(
                    overlap, offset, is_candidate, sizes, shared
                )
            for row in is_candidate.any(axis=1).nonzero()[0].tolist():
                yield offset + row, is_candidate[row], sizes[row], shared[row]

    def _may_fit(
        self,
        overlap: Overlap,
        offset: int,
        mask: np.ndarray,
        sizes: np.ndarray,
        shared: np.ndarray,
    ) -> np.ndarray:
        """Check each chain in ``mask`` for multiple alignments or a source span of feasible size.

        Rows of the three matrices correspond to first segments, starting at ``offset``.
        """
        starts, ends, positions, position_offsets = overlap.stretches
        src_starts, (rows, lasts) = positions[position_offsets[:-1]], mask.nonzero()
        src_ends = src_starts + ends - starts
        firsts = offset + rows
        is_later = (
            np.arange(len(ends)) >= np.arange(offset, offset + len(mask))[:, None]
        )
        min_starts = np.minimum.accumulate(
            np.where(is_later, src_starts, len(overlap.source)), axis=1
        )
        max_ends = np.maximum.accumulate(is_later * src_ends, axis=1)
        bounds = np.array(
            [[src_starts[firsts], min_starts[mask]], [src_ends[lasts], max_ends[mask]]]
        )
        src_starts, src_ends, n_new = self._widened(overlap, *bounds)
        upper_bound = _similarity_upper_bound(
            sizes[mask], np.minimum(shared[mask], src_ends - src_starts), n_new
        )
        is_ambiguous = (
            position_offsets[lasts + 1] - position_offsets[firsts] > lasts + 1 - firsts
        )
        return is_ambiguous | (upper_bound >= self.min_similarity).any(axis=0)

    def _hopeful_counterparts(
        self,
        overlap: Overlap,
        first: int,
        lasts: np.ndarray,
        sizes: np.ndarray,
        shared: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (last segment, start, end) for source spans that pass count-based pruning."""
        chains, starts, ends = overlap.stretches.counterparts(first, lasts)
        lasts = lasts[chains]
        prefix_sums = arrays.lengths_to_offsets(overlap.source)
        starts, ends, n_new = self._widened(overlap, starts, ends)
        upper_bound = _similarity_upper_bound(
            sizes[lasts], np.minimum(shared[lasts], ends - starts), n_new
        )
        spans = np.array([lasts, starts, ends])[:, upper_bound >= self.min_similarity]
        # Deduplicate source spans with the same shingles so they are compared only once.
        spans = spans[
            :,
            _first_unique_indices(
                prefix_sums[spans[2]] - prefix_sums[spans[1]], spans[0]
            ),
        ]
        yield from spans[:, :_CHAIN_COUNT_THRESHOLD].T.tolist()
        lasts, starts, ends = spans = spans[:, _CHAIN_COUNT_THRESHOLD:]
        if len(lasts):
            # Sets with the same start and size are equal, which is common in repetitive text.
            n_source = _n_distinct(overlap.source_previous, starts, ends)
            upper_bound = _similarity_upper_bound(
                sizes[lasts], np.minimum(shared[lasts], n_source), n_source
            )
            distinct = _first_unique_indices(starts << 32 | n_source, sizes[lasts])
            yield from spans[
                :, distinct[upper_bound[distinct] >= self.min_similarity]
            ].T.tolist()

    def _widened(
        self, overlap: Overlap, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Widen source spans to the minimum length and count first shingle occurrences in each."""
        starts = np.minimum(starts, len(overlap.source) - self.width)
        ends = np.maximum(ends, starts + self.width)
        cumulative_distinct = arrays.lengths_to_offsets(overlap.source_previous < 0)
        return starts, ends, cumulative_distinct[ends] - cumulative_distinct[starts]

    def _similar_runs(self, overlap: Overlap) -> list[tuple[int, int, float]]:
        """Verify each window by exact match, falling back to its segments' source positions."""
        width = self.width
        segments = overlap.stretches
        is_shared = overlap.n_places > 0
        if segments.ends[-1] - segments.starts[0] < width:
            return []
        windows = np.arange(len(is_shared) - width + 1)
        n_shared = _rolling_sums(is_shared, width)
        sizes = width - _count_repeats_in_runs(overlap.previous, windows, width)
        shared = n_shared - _count_repeats_in_runs(
            np.where(is_shared, overlap.previous, -1), windows, width
        )
        windows = windows[shared / sizes >= self.min_similarity]
        if not len(windows):
            return []
        all_shared = n_shared[windows] == width
        ends = segments.ends[segments.starts.searchsorted(windows, "right") - 1]
        is_exact = all_shared & (windows + width <= ends)
        # A window spanning segments can match exactly only if its first shingle repeats in the source.
        if (
            needs_check := all_shared & ~is_exact & (overlap.n_places[windows] > 1)
        ).any():
            query_hashes = self.digests(overlap.shingles)[windows[needs_check]]
            src_hashes = np.sort(self.digests(overlap.source))
            is_exact[needs_check] = (
                src_hashes.take(src_hashes.searchsorted(query_hashes), mode="clip")
                == query_hashes
            )
        exact = windows[is_exact]
        results = [(exact, np.ones(len(exact)), *np.zeros((2, len(exact)), np.int64))]

        starts, src_starts = self._run_counterparts(overlap, windows[~is_exact])
        # Without repeated shingles, source positions alone determine the intersection.
        no_repeats = (
            (sizes == width) & (_rolling_sums(overlap.n_places > 1, width) == 0)
        )[starts]
        for batch in _batch_pairs(no_repeats.nonzero()[0]):
            results.append(
                _compare_places(overlap, starts[batch], src_starts[batch], width)
            )
        if not no_repeats.all():
            # Pad the source: an aligned window may extend past either end, where nothing matches.
            source = np.pad(overlap.source, width)
            src_starts = src_starts[~no_repeats] + width
            results += self._compare_sets(
                overlap.shingles, starts[~no_repeats], source, src_starts
            )
        return self._merged(results).passages

    def _run_counterparts(
        self, overlap: Overlap, near: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired query and source starts for the windows in ``near``, aligned by segment."""
        width = self.width
        segments = overlap.stretches
        distinct = near
        # Deduplicate identical windows to limit the number of pairs for repetitive text.
        if (
            np.minimum(overlap.previous[near], overlap.previous[near + width - 1]) >= 0
        ).any():
            hashes = self.digests(overlap.shingles)
            distinct = np.sort(near[np.unique(hashes[near], return_index=True)[1]])
        segment_ids, shifts = segments.shifts()
        low = distinct.searchsorted(segments.starts - width + 1)[segment_ids]
        high = distinct.searchsorted(segments.ends)[segment_ids]
        # Adjacent segments with the same shift would produce duplicate pairs.
        low[1:] = np.maximum(low[1:], high[:-1] * (shifts[1:] == shifts[:-1]))
        starts = distinct[arrays.concat_ranges(low, high - low)]
        src_starts = starts + shifts.repeat(high - low)
        if len(distinct) == len(near):
            return starts, src_starts
        src_hashes = self.digests(np.pad(overlap.source, width))[src_starts + width]
        unique_idx = np.unique(
            hashes[starts] * _HASH_MULTIPLIER + arrays.splitmix64(src_hashes),
            return_index=True,
        )[1]
        near = near[np.argsort(hashes[near])]
        low, high = (
            hashes[near].searchsorted(hashes[starts[unique_idx]], side)
            for side in ("left", "right")
        )
        return near[arrays.concat_ranges(low, high - low)], src_starts[
            unique_idx
        ].repeat(high - low)

    def digests(self, shingles: np.ndarray) -> np.ndarray:
        """Return a hash covering all words of each window along the last axis."""
        count = shingles.shape[-1] - self.width + 1
        digests = np.zeros(count, np.uint64)
        for shift in (*range(0, self.width - 1, self.shingle_words), self.width - 1):
            digests = digests * _HASH_MULTIPLIER + shingles[..., shift : shift + count]
        return digests

    def verify(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        source: np.ndarray,
        source_starts: np.ndarray,
    ) -> MatchResult:
        """Compare the windows at ``starts`` with the corresponding windows in ``source``.

        Similar windows are trimmed to their shared shingles and merged if overlapping or adjacent.
        Merged spans of at least ``min_words`` are returned with their highest window similarity.
        """
        return self._merged(self._compare_sets(shingles, starts, source, source_starts))

    def _compare_sets(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        source: np.ndarray,
        places: np.ndarray,
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the window starts and ``_compare`` results for each batch of window pairs."""
        offsets = np.arange(self.width)
        return [
            (
                batch,
                *_compare(
                    shingles[batch[:, None] + offsets],
                    source[src_batch[:, None] + offsets],
                ),
            )
            for batch, src_batch in zip(_batch_pairs(starts), _batch_pairs(places))
        ]

    def _merged(self, comparisons: list[tuple[np.ndarray, ...]]) -> MatchResult:
        starts, similarity, lead, trail = map(np.concatenate, zip(*comparisons))
        matches = np.flatnonzero(similarity >= self.min_similarity)
        if not len(matches):
            return MatchResult([])
        span_starts = (starts + lead)[matches]
        span_ends = (starts + self.min_words - trail)[matches]
        merged_starts, merged_ends = arrays.merge_intervals(span_starts, span_ends)
        scores = np.zeros(len(merged_starts))
        np.maximum.at(
            scores,
            merged_starts.searchsorted(span_starts, "right") - 1,
            similarity[matches],
        )
        passages = zip(merged_starts.tolist(), merged_ends.tolist(), scores.tolist())
        return MatchResult([p for p in passages if p[1] - p[0] >= self.min_words])


def remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove sorted, disjoint word spans and their trailing whitespace from ``text``."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_spans = zip([0, *word_offsets[ends]], [*word_offsets[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_spans)


def _batch_pairs(pairs: np.ndarray) -> Iterator[np.ndarray]:
    return (
        pairs[i : i + _PAIRS_PER_STEP] for i in range(0, len(pairs), _PAIRS_PER_STEP)
    )


def _rolling_sums(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = arrays.lengths_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[:-width]


def _count_repeats_in_runs(
    previous: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray | int:
    """Count the shingles in each window whose ``previous`` occurrence is in the same window."""
    repeats = (previous >= 0).nonzero()[0]
    repeats = repeats[repeats - previous[repeats] < width]
    if not len(repeats):
        return 0
    return repeats.searchsorted(starts + width) - np.sort(
        previous[repeats]
    ).searchsorted(starts)


def _count_repeats_in_chains(cells: np.ndarray, n_rows: int, n_cols: int) -> np.ndarray:
    """For each (first, last) segment pair, count repeats with row > first and column <= last."""
    counts = np.bincount(cells, minlength=(n_rows + 1) * n_cols).reshape(-1, n_cols)
    return counts[:0:-1].cumsum(axis=0)[::-1].cumsum(axis=1)


def _similarity_upper_bound(
    n_query: np.ndarray, max_shared: np.ndarray, min_source_size: np.ndarray
) -> np.ndarray:
    """Return an upper bound on Jaccard similarity from the set sizes."""
    return max_shared / (n_query + np.maximum(min_source_size - max_shared, 0))


def _first_unique_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sorted first-occurrence indices of distinct (key, small integer) pairs."""
    pair_hashes = arrays.splitmix64(keys.view("u8")).view("i8") + values
    return np.sort(np.unique(pair_hashes, return_index=True)[1])


def _n_distinct(
    previous: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the distinct shingles in each [start, end) span."""
    counts = np.empty_like(starts)
    order = np.argsort(starts)
    for low, high in pairwise(arrays.run_offsets(starts[order]).tolist()):
        start = starts[order[low]]
        group_ends = ends[order[low:high]]
        first_occurrences = (previous[start : group_ends.max()] < start).nonzero()[0]
        counts[order[low:high]] = first_occurrences.searchsorted(group_ends - start)
    return counts


def _jaccard(overlap: Overlap, query_span: slice, src_span: slice) -> float:
    combined = np.concatenate([overlap.shingles[query_span], overlap.source[src_span]])
    combined.sort()
    n_union = 1 + np.count_nonzero(combined[1:] != combined[:-1])
    n_query = np.count_nonzero(overlap.previous[query_span] < query_span.start)
    n_source = np.count_nonzero(overlap.source_previous[src_span] < src_span.start)
    return float((n_query + n_source - n_union) / n_union)


def _compare_places(
    overlap: Overlap, starts: np.ndarray, places: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``starts`` and ``_compare`` results, given at most one source position per shingle."""
    offsets = overlap.first_places.take(np.arange(width)[:, None] + starts)
    offsets -= places.astype(np.int32)
    is_shared = offsets.view(np.uint32) < width
    ranks = np.arange(1, width + 1, dtype=np.min_scalar_type(width))[:, None]
    n_shared = is_shared.sum(axis=0, dtype=ranks.dtype)
    lead, trail = (
        width - (is_shared * rank).max(axis=0) for rank in (ranks[::-1], ranks)
    )
    # All out-of-bounds source positions count as a single shingle.
    length = np.minimum(places + width, len(overlap.source)) - np.maximum(places, 0)
    n_source = (
        length
        + (length < width)
        - _count_repeats_in_runs(overlap.source_previous, places, width)
    )
    return starts, n_shared / (width + n_source - n_shared), lead, trail


def _compare(query_rows: np.ndarray, src_rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return Jaccard similarity and leading/trailing unmatched query shingle counts per row pair."""
    width = query_rows.shape[1]
    is_exact = (query_rows == src_rows).all(axis=1)
    similarity, (lead, trail) = np.ones(len(query_rows)), np.zeros(
        (2, len(query_rows)), np.int64
    )
    # Pack the column index into the low bits so query shingles sort just before equal source ones.
    bits = (2 * width).bit_length()
    combined = np.hstack([query_rows[~is_exact], src_rows[~is_exact]]).astype(np.int64)
    combined = np.sort(combined << bits | np.arange(2 * width), axis=1)
    values = combined >> bits
    columns = combined & (2**bits - 1)
    repeats = values[:, 1:] == values[:, :-1]
    is_shared = repeats & (columns[:, :-1] < width) & (columns[:, 1:] >= width)
    similarity[~is_exact] = is_shared.sum(axis=1) / (2 * width - repeats.sum(axis=1))
    for column in np.flatnonzero((repeats[:, :-1] & repeats[:, 1:]).any(axis=0))[::-1]:
        is_shared[:, column] |= repeats[:, column] & is_shared[:, column + 1]
    lead[~is_exact] = np.where(is_shared, columns[:, :-1], width).min(axis=1)
    trail[~is_exact] = width - 1 - np.where(is_shared, columns[:, :-1], 0).max(axis=1)
    return similarity, lead, trail
