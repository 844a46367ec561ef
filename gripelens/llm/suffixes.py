"""Record layout and per-task block operations for the sparse suffix array.

A record holds the suffix at an anchor, truncated at the end of the anchor's last window, and its
``left`` context: the bytes back to the start of the first window, in reverse order. Both are
zero-padded. Two windows that start ``d`` bytes before their anchors are equal if and only if the
records share ``d`` bytes to the left and the rest of a window to the right.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from gripelens.llm import arrays, exchange, sorted_runs
from gripelens.llm.anchors import Anchors, core_bytes

# ``echoes`` flags a span whose bytes recur in the same document. Those occurrences are removed too.
SPAN_DTYPE = np.dtype(
    [
        ("doc_key", "i8"),
        ("text_hash", "i4"),
        ("start", "i4"),
        ("end", "i4"),
        ("echoes", "?"),
    ]
)

_LOCATION_FIELDS = [
    ("before", "u1"),
    ("after", "u1"),
    ("doc_key", "i8"),
    ("text_hash", "i4"),
    ("position", "i4"),
    ("echoes", "?"),
    ("crowded", "?"),
    ("cell", "i4"),
]
_FRONT_CODED_DTYPE = np.dtype([("shared", "u1"), *_LOCATION_FIELDS])


class SuffixSorter:
    """The stages of the distributed suffix sort, for a given window length and shuffle route."""

    def __init__(self, window: int, route: exchange.Route):
        self.window, self.route = window, route
        self.reach = window - core_bytes(window)
        self.record = self.record_type(window)
        self.n_cells = route.n_cells

    @staticmethod
    def record_type(window: int) -> np.dtype:
        """Return the record dtype. The leading fields, through ``after``, hold the full content."""
        left_width = window - core_bytes(window)
        return np.dtype(
            [("suffix", "u1", window), ("left", "u1", left_width), *_LOCATION_FIELDS]
        )

    def cut(self, text: bytes, anchors: Anchors) -> np.ndarray:
        """Build one record per anchor, assigned to a cell by its core's fingerprint."""
        padded = np.frombuffer(bytes(self.reach) + text + bytes(self.window), np.uint8)
        contexts = padded[
            anchors.position[:, None] + np.arange(self.reach + self.window)
        ]
        records = np.zeros(len(contexts), self.record)
        right_mask = np.arange(self.window) < anchors.after[:, None]
        left_mask = np.arange(self.reach) < anchors.before[:, None]
        records["suffix"] = contexts[:, self.reach :] * right_mask
        records["left"] = contexts[:, self.reach - 1 :: -1] * left_mask
        records["before"], records["after"] = anchors.before, anchors.after
        records["position"], records["cell"] = (
            anchors.position,
            anchors.fingerprint % self.n_cells,
        )
        return records

    def presort(
        self, block: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted chunks of about ``chunk_size`` records, each with its known duplicate spans.

        A hot (``crowded``) core would overload its cell, so each of its windows becomes its own suffix.
        """
        block, spans = self.collapse(block.take(self._order(block)))
        yield block.compress(~block["crowded"]), spans
        hot_records = block.compress(block["crowded"])
        for chunk in arrays.balanced_slices(
            self._window_counts(hot_records), chunk_size
        ):
            windows = self._one_per_window(hot_records[chunk])
            yield self.collapse(windows.take(self._order(windows)))

    def collapse(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate adjacent records by content, keeping one from the earliest document.

        Return the remaining records and the spans to remove from later documents.
        """
        content = self._content(records)
        group_ids = np.cumsum(
            sorted_runs.common_prefix_lengths(content) < content.shape[1]
        )
        records = records.take(
            np.lexsort((records["text_hash"], records["doc_key"], group_ids))
        )
        is_duplicate = _has_earlier_doc(group_ids, records["doc_key"])
        duplicates = records.compress(is_duplicate)
        offsets = arrays.run_offsets(
            group_ids, records["doc_key"], records["text_hash"]
        )
        first_records = records.take(offsets[:-1])
        first_records["echoes"] = (np.diff(offsets) > 1) | first_records["echoes"]
        spans = _build_spans(duplicates, duplicates["before"], duplicates["after"])
        return first_records.compress(~is_duplicate[offsets[:-1]]), spans

    def runs(self, records: np.ndarray, hop: int) -> Iterator[dict]:
        """Partition sorted ``records`` into one front-coded run per shuffle address."""
        for address, indices in self.route.deal(records["cell"].astype(np.int64), hop):
            run = records.take(indices)
            encoded = np.empty(len(run), _FRONT_CODED_DTYPE)
            encoded["shared"], tails = sorted_runs.front_code(run["suffix"])
            for name, _ in _LOCATION_FIELDS:
                encoded[name] = run[name]
            left_bytes = run["left"][np.arange(self.reach) < run["before"][:, None]]
            payload = zstandard.compress(left_bytes.tobytes() + tails, 1)
            metadata = exchange.pack(encoded)
            yield {
                "address": address,
                "size": len(run),
                "places": metadata,
                "letters": payload,
            }

    def merge(self, runs: pa.Table, decode: bool) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``runs`` and return the sorted records and their LCP array.

        The ``suffix`` field is populated only if ``decode`` is set, as needed for a further hop.
        """
        metadata = [
            exchange.unpack(packed.as_py(), _FRONT_CODED_DTYPE)
            for packed in runs["places"]
        ]
        left_bytes, tails = bytearray(), bytearray()
        for run, packed in zip(metadata, runs["letters"]):
            payload = zstandard.decompress(packed.as_py())
            n_left_bytes = int(run["before"].sum())
            left_bytes += payload[:n_left_bytes]
            tails += payload[n_left_bytes:]
        encoded = arrays.joined(metadata)
        records = np.zeros(len(encoded), self.record)
        for name, _ in _LOCATION_FIELDS:
            records[name] = encoded[name]
        left_mask = np.arange(self.reach) < encoded["before"][:, None]
        records["left"][left_mask] = np.frombuffer(left_bytes, np.uint8)
        front_coded = (encoded["shared"], bytes(tails), self.window)
        if decode:
            records["suffix"] = sorted_runs.front_decode(*front_coded)
        order, lcps = sorted_runs.merge_runs(list(map(len, metadata)), *front_coded)
        return records.take(order), lcps

    def repeated_spans(self, records: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        """Return the span of each merged record's windows that also occur in an earlier document."""
        left_order = sorted_runs.sort_order(records["left"])
        left_lcps = sorted_runs.common_prefix_lengths(records["left"][left_order])
        left_rank = np.argsort(left_order)
        before, after, doc_keys = (
            records[name].copy() for name in ("before", "after", "doc_key")
        )
        match_before, match_after = np.zeros((2, len(records)), np.int32)
        for left_length in range(self.reach + 1):
            right_length = self.window - left_length
            rows = np.flatnonzero((before >= left_length) & (after >= right_length))
            right_ids = np.cumsum(lcps < right_length)[rows]
            window_ids = (
                right_ids << 32 | np.cumsum(left_lcps < left_length)[left_rank[rows]]
            )
            order = np.argsort(window_ids)
            duplicate_rows = rows[order][
                _has_earlier_doc(window_ids[order], doc_keys[rows[order]])
            ]
            match_before[duplicate_rows] = left_length
            match_after[duplicate_rows] = np.maximum(
                match_after[duplicate_rows], right_length
            )
        has_match = match_after > 0
        return _build_spans(
            records.compress(has_match), match_before[has_match], match_after[has_match]
        )

    def _content(self, records: np.ndarray) -> np.ndarray:
        width = self.record.fields["doc_key"][1]
        return records.view(np.uint8).reshape(len(records), self.record.itemsize)[
            :, :width
        ]

    def _order(self, records: np.ndarray) -> np.ndarray:
        return sorted_runs.sort_order(self._content(records))

    def _window_counts(self, records: np.ndarray) -> np.ndarray:
        return records["before"].astype(np.int64) + records["after"] - self.window + 1

    def _one_per_window(self, records: np.ndarray) -> np.ndarray:
        counts = self._window_counts(records)
        row = np.repeat(np.arange(len(records)), counts)
        shift = arrays.concat_ranges(-records["before"].astype(np.int64), counts)
        contexts = np.hstack([records["left"][:, ::-1], records["suffix"]])
        windows = records.take(row)
        windows["suffix"] = sliding_window_view(contexts, self.window, 1)[
            row, self.reach + shift
        ]
        windows["left"], windows["before"], windows["after"] = 0, 0, self.window
        windows["position"] += shift
        factors = arrays.splitmix64(np.arange(1, self.window + 1, dtype=np.uint64))
        hashes = arrays.splitmix64(np.einsum("ij,j->i", windows["suffix"], factors))
        windows["cell"] = hashes % self.n_cells
        return windows


def _has_earlier_doc(group_ids: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    """Return whether each row's run of equal ``group_ids`` contains a smaller document key."""
    offsets = arrays.run_offsets(group_ids)
    return doc_keys > np.repeat(
        np.minimum.reduceat(doc_keys, offsets[:-1]), np.diff(offsets)
    )


def _build_spans(
    records: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(records), SPAN_DTYPE)
    for name in ("doc_key", "text_hash", "echoes"):
        spans[name] = records[name]
    spans["start"], spans["end"] = (
        records["position"] - before,
        records["position"] + after,
    )
    return spans
