"""Minimizer sampling of the suffixes that represent all fixed-length windows of a text.

A window's anchor is the start of its lowest-hash core, a substring of about half the window length.
It depends only on the window's bytes, so identical windows have anchors at the same offset. With
50-byte windows, about fourteen windows share each anchor.
"""

from typing import NamedTuple

import numpy as np

from gripelens.llm.arrays import run_offsets, splitmix64

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
# Fingerprints only select suffixes to sort. A collision adds a suffix but cannot affect results.
_FINGERPRINT_BITS = 48


class Anchors(NamedTuple):
    """Anchor positions, their windows' extents ``before`` and ``after`` them, and core hashes."""

    position: np.ndarray
    before: np.ndarray
    after: np.ndarray
    fingerprint: np.ndarray


def core_bytes(window_size: int) -> int:
    """Return the core length in bytes: half the window, rounded down to whole machine words."""
    return window_size // (2 * _WORD_BYTES) * _WORD_BYTES


def find_anchors(text: bytes, window_size: int) -> Anchors:
    """Find the anchors in a text of at least ``window_size`` bytes, breaking ties leftmost."""
    core_size = core_bytes(window_size)
    words = (
        np.ndarray(len(text) - _WORD_BYTES + 1, "<u8", text, strides=(1,))
        * _HASH_MULTIPLIER
    )
    words ^= words >> 32
    n_cores = len(text) - core_size + 1
    hashes = words[:n_cores] * _HASH_MULTIPLIER
    for offset in range(_WORD_BYTES, core_size, _WORD_BYTES):
        hashes += words[offset : offset + n_cores]
        hashes *= _HASH_MULTIPLIER

    minimizers = hashes & _HIGH_32_MASK | np.arange(n_cores, dtype=np.uint64)
    covered = 1
    cores_per_window = window_size - core_size + 1
    while covered < cores_per_window:
        step = min(covered, cores_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    starts = run_offsets(minimizers)
    position = minimizers[starts[:-1]].astype(np.int32)
    fingerprint = splitmix64(hashes[position]) >> (64 - _FINGERPRINT_BITS)
    before = position - starts[:-1]
    after = starts[1:] + (window_size - 1) - position
    return Anchors(position, before, after, fingerprint.view(np.int64))
