"""MinHash signatures for all subsequences of a text, computed without enumerating them.

In the Cartesian tree over the token hashes, each node holds the minimum hash of its subtree's
range. All subsequences in that range that contain the node share it as their MinHash. Such a group
is a compact window (Peng, Wang and Deng, 2023), and ``n`` tokens produce about ``2n / width``
sufficiently wide windows.
"""

from typing import NamedTuple

import numpy as np

from gripelens.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

_POSITION_MASK = 2**32 - 1


class Windows(NamedTuple):
    """Subsequences starting from ``first`` through ``last``, with their MinHash at ``centre``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Return sorted windows that cover each subsequence of ``width`` tokens exactly once.

    ``hashes`` are 31-bit values, split into texts by ``offsets``. The trees for all texts are built
    together, one level per iteration, until the ranges are narrower than ``width``. Among equal
    hashes the leftmost is the parent, and the whole chain is processed in one iteration to avoid
    worst-case behaviour on repetitive text.
    """
    keys = np.append(hashes.astype(np.int64) << 32 | np.arange(len(hashes)), 0)
    sorted_keys = np.sort(keys[:-1])
    low, high = offsets[:-1], offsets[1:]
    windows = [np.empty((3, 0), np.int64)]
    while (is_wide := high - low >= width).any():
        low = np.sort(low[is_wide])
        high = np.sort(high[is_wide])
        roots = np.minimum.reduceat(
            keys[: high[-1] + 1], np.column_stack([low, high]).ravel()
        )[::2]
        chain_start = sorted_keys.searchsorted(roots)
        chain_size = (
            sorted_keys.searchsorted(roots & ~_POSITION_MASK | high) - chain_start
        )
        chain_offsets = lengths_to_offsets(chain_size)
        centre = sorted_keys[concat_ranges(chain_start, chain_size)] & _POSITION_MASK
        left = np.append(0, centre[:-1] + 1)
        left[chain_offsets[:-1]] = low
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, np.repeat(high, chain_size) - width)
        windows.append(np.stack([first, last, centre])[:, first <= last])
        low = np.append(left, centre[chain_offsets[1:] - 1] + 1)
        high = np.append(centre, high)
    return Windows(*np.sort(np.hstack(windows), axis=1))


def compute_window_signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: range
) -> tuple[Windows, np.ndarray]:
    """Compute compact windows with one hash function per seed and intersect their intervals.

    Returns the intervals over which all MinHash values are constant, and a combined signature for
    each. The centres come from the first hash function.
    """
    multipliers = splitmix64(np.array(seeds, np.uint64) + 1) | 1
    seed_windows = [
        compact_windows(tokens * multiplier >> 33, offsets, width)
        for multiplier in multipliers
    ]
    is_start, is_end = np.zeros((2, len(tokens)), bool)
    for windows in seed_windows:
        is_start[windows.first], is_end[windows.last] = True, True
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(is_end)
    centres = [
        windows.centre[windows.last.searchsorted(first)] for windows in seed_windows
    ]
    signatures = np.zeros(len(first), np.uint64)
    for centre, multiplier in zip(centres, multipliers):
        signatures = splitmix64(signatures + tokens[centre] * multiplier)
    return Windows(first, last, centres[0]), signatures.view(np.int64)
