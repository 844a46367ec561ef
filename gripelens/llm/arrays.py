"""Executor-side helpers for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with SplitMix64 so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of similar total size, each exceeding ``limit`` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    targets = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    bounds = np.unique(np.append(np.searchsorted(offsets, targets), len(sizes)))
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def coalesce_chunks(
    chunks: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Coalesce ``chunks`` into non-empty blocks; all but the last have at least ``min_rows``."""
    buffer, n_rows = [], 0
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= min_rows:
            block, buffer, n_rows = joined(buffer), [], 0
            yield block
    if buffer:
        yield joined(buffer)


def joined(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate same-dtype record arrays as bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def as_table(records: np.ndarray) -> pa.Table:
    """Convert a record array to an Arrow table."""
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat ``data`` and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric ``lists``, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def structs_to_columns(structs: pa.ListScalar) -> list[np.ndarray]:
    """Convert a list of numeric structs to one NumPy array per field."""
    return [field.to_numpy(zero_copy_only=False) for field in structs.values.flatten()]


def record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` as Arrow record batches of up to 256 rows."""
    for chunk in batched(rows, 256):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
