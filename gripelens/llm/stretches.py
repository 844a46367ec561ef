"""Split a text into stretches: runs of consecutive shingles that also occur in a source text."""

from typing import NamedTuple

import numpy as np

from gripelens.llm import arrays

_POSITION_BITS = 31
_NO_POSITION = -(2**30)


class Stretches(NamedTuple):
    """Matching stretches. Stretch ``n`` has source positions ``places[offsets[n] : offsets[n + 1]]``."""

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    def shifts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's stretch index and shift (source position minus text position)."""
        stretch_indices = np.repeat(np.arange(len(self.starts)), np.diff(self.offsets))
        return stretch_indices, self.places - self.starts[stretch_indices]

    def counterparts(self, first: int, lasts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find candidate source spans for the chains from stretch ``first`` to each of ``lasts``.

        For every occurrence of the first stretch, pick the best-aligned occurrence of each other
        stretch. A candidate either lies between the chain's endpoints or, since the source order may
        differ, encloses all its stretches. Return each candidate's index in ``lasts``, start and end.
        """
        chain = slice(first, lasts.max() + 1)
        starts = self.starts[chain]
        lengths = self.ends[chain] - self.starts[chain]
        offsets = self.offsets[first : chain.stop + 1] - self.offsets[first]
        positions = self.places[self.offsets[first] : self.offsets[chain.stop]]
        expected = positions[: offsets[1], None] + starts - starts[0]
        key_prefixes = np.arange(len(starts)) << 32
        insert_at = (key_prefixes.repeat(np.diff(offsets)) + positions).searchsorted(
            key_prefixes + expected
        )
        left, right = (
            positions[i.clip(offsets[:-1], offsets[1:] - 1)]
            for i in (insert_at - 1, insert_at)
        )
        lows = np.where(expected - left <= right - expected, left, right)
        highs = lows + lengths
        lows = np.vstack(
            [np.broadcast_to(lows[:, :1], lows.shape), np.minimum.accumulate(lows, 1)]
        )
        highs = np.vstack([highs, np.maximum.accumulate(highs, 1)])
        bounds = (bound[:, lasts - first].T.ravel() for bound in (lows, highs))
        return np.arange(len(lasts)).repeat(len(lows)), *bounds


class Overlap(NamedTuple):
    """The 32-bit shingle hashes of a text and its source, and the matches between them.

    ``previous`` and ``source_previous`` give each shingle's previous position in its own text, or -1.
    Each shingle of the text occurs ``n_places`` times in the source, first at ``first_places``.
    """

    shingles: np.ndarray
    source: np.ndarray
    previous: np.ndarray
    source_previous: np.ndarray
    n_places: np.ndarray
    first_places: np.ndarray
    stretches: Stretches


def compute_overlap(shingles: np.ndarray, source: np.ndarray) -> Overlap:
    """Greedily match ``shingles`` to ``source`` from left to right, taking the longest stretches."""
    text_sorted, text_order, previous = _sort_shingles(shingles)
    source_sorted, source_order, source_previous = _sort_shingles(source)
    low, high = np.empty((2, len(shingles)), np.int64)
    low[text_order], high[text_order] = source_sorted.searchsorted(
        text_sorted
    ), source_sorted.searchsorted(text_sorted, "right")
    n_matches, is_shared = high - low, low < high
    first_positions = np.where(
        is_shared, source_order.take(low, mode="clip"), _NO_POSITION
    ).astype(np.int32)
    # Consecutive first positions form a stretch, unless its boundary shingles also occur elsewhere.
    breaks = np.ones(len(shingles) + 1, bool)
    breaks[1:-1] = first_positions[1:] != first_positions[:-1] + 1
    run_starts = (breaks[:-1] & is_shared).nonzero()[0]
    run_lasts = (breaks[1:] & is_shared).nonzero()[0]
    starts = []
    ends = []
    positions = []
    match_end = 0
    prefix_sums = None
    for start, end in zip(run_starts.tolist(), (run_lasts + 1).tolist()):
        while (start := max(start, match_end)) < end:
            matches = source_order[low[start] : high[start]]
            match_end = end
            if len(matches) > 1 or (end < len(shingles) and n_matches[end] > 1):
                prefix_sums = prefix_sums or (
                    arrays.lengths_to_offsets(shingles),
                    arrays.lengths_to_offsets(source),
                )
                matches = _longest_matches(start, matches, *prefix_sums)
                max_length = min(len(shingles) - start, len(source) - int(matches[0]))
                is_mismatch = (
                    shingles[start : start + max_length]
                    != source[matches[0] : matches[0] + max_length]
                )
                match_end = start + (int(is_mismatch.argmax()) or max_length)
            starts.append(start)
            ends.append(match_end)
            positions.append(matches)
    offsets = arrays.lengths_to_offsets(list(map(len, positions)))
    positions = np.concatenate([source_order[:0], *positions])
    stretches = Stretches(*np.array([starts, ends], int), positions, offsets)
    return Overlap(
        shingles,
        source,
        previous,
        source_previous,
        n_matches,
        first_positions,
        stretches,
    )


def _sort_shingles(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted shingles, their positions, and each shingle's previous position or -1."""
    keys = shingles.astype(np.int64) << _POSITION_BITS | np.arange(len(shingles))
    keys.sort()
    values = keys >> _POSITION_BITS
    order = keys & (2**_POSITION_BITS - 1)
    previous = np.full(len(keys), -1)
    duplicates = (values[1:] == values[:-1]).nonzero()[0]
    previous[order[duplicates + 1]] = order[duplicates]
    return values, order, previous


def _longest_matches(
    start: int, candidates: np.ndarray, text_sums: np.ndarray, source_sums: np.ndarray
) -> np.ndarray:
    """Return the candidate source positions with the longest match at ``start``, using prefix sums."""
    max_length = min(len(text_sums) - start, len(source_sums) - int(candidates[0])) - 1
    length = 1
    # Hash sums compare a whole range at once, which avoids worst-case runtime on repetitive text.
    step = 1 << max_length.bit_length()
    while len(candidates) > 1 and (step := step // 2):
        if (next_length := length + step) <= max_length:
            in_bounds = candidates[candidates + next_length < len(source_sums)]
            expected_sum = text_sums[start + next_length] - text_sums[start]
            is_equal = (
                source_sums[in_bounds + next_length] - source_sums[in_bounds]
                == expected_sum
            )
            if is_equal.any():
                candidates = in_bounds[is_equal]
                length = next_length
    return candidates
