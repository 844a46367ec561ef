"""Front coding and k-way merging for sorted runs of fixed-width byte strings.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous
string, plus the remaining tail. Runs are merged without decoding, using the LCP-aware loser tree of
Bingmann, Eberle and Sanders (2017).
"""

from array import array

import numpy as np

from gripelens.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = strings[1:] != strings[:-1]
    return is_mismatch.argmax(axis=1)


def sort_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    keys = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")
    return np.argsort(keys.ravel(), kind="stable")


def front_code(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Encode sorted ``strings`` as their LCP lengths and concatenated tails."""
    lcps = common_prefix_lengths(strings)
    return lcps, strings[np.arange(strings.shape[1]) >= lcps[:, None]].tobytes()


def front_decode(lcps: np.ndarray, tails: bytes, width: int) -> np.ndarray:
    """Decode the output of ``front_code``, for one run or several concatenated runs."""
    is_stored = np.arange(width) >= lcps[:, None]
    strings = np.zeros(is_stored.shape, np.uint8)
    strings[is_stored] = np.frombuffer(tails, np.uint8)
    rows = np.arange(len(lcps))
    for column in range(width):
        strings[:, column] = strings[
            np.maximum.accumulate(rows * is_stored[:, column]), column
        ]
    return strings


def merge_runs(
    run_sizes: list[int], lcps: np.ndarray, tails: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated, non-empty front-coded runs. Return the sort order and its LCP array.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Of two
    candidates, the one with the longer LCP with the last output sorts first. Bytes are compared only
    when the LCPs are equal, and only from that offset on, which always lies within both tails.
    """
    n_runs = len(run_sizes)
    run_offsets = lengths_to_offsets(run_sizes)
    lcps = lcps.astype(np.int64)
    tail_end = memoryview(lengths_to_offsets(width - lcps)[1:])
    parent = memoryview(np.repeat((np.arange(n_runs) + n_runs) // 2, run_sizes))
    next_lcps = np.roll(lcps, -1)
    next_lcps[run_offsets[1:] - 1] = _EXHAUSTED
    next_lcps = memoryview(next_lcps)
    # Initialise each node with a sentinel that always wins, so that a real string replaces it.
    losers = [0] * n_runs
    loser_lcps = [width + 1] * n_runs

    def sift_up(node: int, current: int, lcp: int) -> tuple[int, int]:
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                current, losers[node] = losers[node], current
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp and 0 <= lcp < width:
                other, n_bytes = losers[node], width - lcp
                current_key = int.from_bytes(
                    tails[tail_end[current] - n_bytes : tail_end[current]]
                )
                other_key = int.from_bytes(
                    tails[tail_end[other] - n_bytes : tail_end[other]]
                )
                loser_lcps[node] = (
                    width - ((current_key ^ other_key).bit_length() + 7) // 8
                )
                if other_key < current_key:
                    current, losers[node] = other, current
            node //= 2
        return current, lcp

    for run_start in run_offsets[:-1].tolist():
        winner, lcp = sift_up(parent[run_start], run_start, 0)
    order, merged_lcps = array("q"), array("q")
    for _ in range(len(lcps)):
        order.append(winner)
        merged_lcps.append(lcp)
        winner, lcp = sift_up(parent[winner], winner + 1, next_lcps[winner])
    return np.asarray(order), np.asarray(merged_lcps)
