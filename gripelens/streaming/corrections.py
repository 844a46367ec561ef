"""Stateful conversion of a record stream into a changelog of each key's current row.

Keys are bucketed by range, and each bucket's state entry holds its current rows as a small Arrow
table. This reduces calls into Python and bounds how much state a late row rewrites.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

KEYS_PER_ENTRY = 4096
# Spark sizes a stateful function's batches by row count, and each row here is a whole state entry.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "128"}

_STATE_SCHEMA = "rows binary"
_ROWS_PER_CHUNK = 2**15


def build_changelog(stream_df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Emit rows that become current with ``sign`` 1, and retract the rows they replace with -1.

    ``key`` must be a non-null integer column. A key's current row has the greatest ``order_by``,
    with ties broken by the other columns in order and nulls ranked lowest. Each chunk is
    deduplicated by key before the shuffle. Keep the input narrow, as all columns are held in state.
    Run with ``SMALL_ARROW_BATCH_SETTINGS``, or a task will hold thousands of state entries at once.
    """
    sort_columns = [
        key,
        order_by,
        *(name for name in stream_df.columns if name not in (key, order_by)),
    ]

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk = chunk.take(_find_current_row_indices(chunk, sort_columns))
            bucket_ids, offsets = np.unique(
                chunk[key].to_numpy() // KEYS_PER_ENTRY, return_index=True
            )
            payloads = [
                _serialise_table(chunk[start:end])
                for start, end in pairwise([*offsets, len(chunk)])
            ]
            yield pa.record_batch({"entry": bucket_ids, "rows": payloads})

    def update_state(
        bucket_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            state_tables = [
                _deserialise_table(payload) for payload in state.getOption or ()
            ]
            combined = pa.concat_tables(
                [*state_tables, *map(_deserialise_table, batch["rows"])]
            )
            current_indices = _find_current_row_indices(combined, sort_columns)
            state.update((_serialise_table(combined.take(current_indices)),))
            signs = np.bincount(current_indices, minlength=len(combined))
            signs[: sum(map(len, state_tables))] -= 1
            changes = combined.append_column("sign", [signs]).filter(signs != 0)
            yield pd.DataFrame({"rows": [_serialise_table(changes)]})

    def unpack_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["rows"]):
            yield from _deserialise_table(payload.as_py()).to_batches()

    return (
        stream_df.mapInArrow(pack_by_bucket, f"entry bigint, {_STATE_SCHEMA}")
        .groupBy("entry")
        .applyInPandasWithState(
            update_state,
            _STATE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(
            unpack_changes,
            StructType([*stream_df.schema, StructField("sign", LongType())]),
        )
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about ``_ROWS_PER_CHUNK`` rows."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _find_current_row_indices(
    table: pa.Table, sort_columns: Sequence[str]
) -> np.ndarray:
    """Return the index of each key's greatest row. Ties keep the first, so duplicates are no-ops."""
    sorted_indices = pc.sort_indices(
        table, [(name, "descending") for name in sort_columns]
    ).to_numpy()
    _, first_positions = np.unique(
        table[sort_columns[0]].to_numpy()[sorted_indices], return_index=True
    )
    return sorted_indices[first_positions].astype(np.int64)


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialise_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()
