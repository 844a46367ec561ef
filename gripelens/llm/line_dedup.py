"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Only 128-bit line hashes are sorted. They are range-partitioned by hash, document and position to
avoid skew, even when a line appears in every document. A single streaming pass keeps the first
document for each hash, and the result is a compressed bitmap per document.
"""

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gripelens.llm import documents
from gripelens.llm.arrays import run_start_mask
from gripelens.llm.documents import KEY, KEY_SCHEMA
from gripelens.sources.scratch import pin

_OCCURRENCE_SCHEMA = f"high bigint, low bigint, {KEY_SCHEMA}, position int"
_MAX_UTF8_BYTES = 4


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["smallest", "largest"] = "largest",
) -> DataFrame:
    """Return the ``KEY``, n_dropped and keep_bitmap of each document that has lines to drop.

    Lines are split on line feeds and compared ignoring ASCII case and leading or trailing ASCII
    whitespace. A line of at least ``min_chars`` code points that appears in at least ``min_docs``
    documents is kept only in the one with the smallest or largest id, which retains every
    occurrence. Rows that share an id count as one document, and rows with a null id are ignored.

    Each bitmap is zlib-compressed with one bit per line, least significant bit first; 1 means keep.
    Lines past the end of the bitmap are kept, as are all lines of a document without a bitmap.
    """
    doc_order = {"smallest": F.asc, "largest": F.desc}[keep]("doc_key")
    sort_keys = ["high", "low", doc_order, "position"]
    # Materialise first: range partitioning reads its input twice, once to sample it.
    occurrences = pin(
        _extract_line_occurrences(
            documents.select_comparable(documents.with_doc_key(docs)), min_chars
        )
    )
    sorted_occurrences = occurrences.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys)
    candidates = pin(
        sorted_occurrences.mapInArrow(
            lambda batches: _find_duplicate_occurrences(batches, min_docs),
            f"{_OCCURRENCE_SCHEMA}, sure boolean",
        )
    )
    boundary_duplicates = _resolve_boundary_occurrences(
        candidates.filter("NOT sure"), doc_order, min_docs
    )
    duplicates = (
        candidates.filter("sure").select(*KEY, "position").union(boundary_duplicates)
    )
    duplicates_by_doc = duplicates.groupBy(*KEY).agg(
        F.collect_set("position").alias("positions")
    )

    @F.arrow_udf("binary")
    def encode_bitmaps(position_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _encode_bitmap(positions.values.to_numpy())
                for positions in position_lists
            ),
            pa.binary(),
        )

    return duplicates_by_doc.select(
        *KEY,
        F.size("positions").cast("bigint").alias("n_dropped"),
        encode_bitmaps("positions").alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap, adding n_lines (before filtering) and n_dropped.

    All rows are returned. A null or empty text counts as one empty line and is left unchanged. A
    text becomes empty if all its lines are dropped.
    """

    @F.arrow_udf("binary")
    def filter_texts(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        pairs = ((text.as_py(), bitmap.as_py()) for text, bitmap in zip(texts, bitmaps))
        return pa.array(
            (text and _filter_lines(text, bitmap) for text, bitmap in pairs),
            pa.binary(),
        )

    has_duplicates = F.expr("keep_bitmap IS NOT NULL AND doc_id IS NOT NULL")
    filtered_text = filter_texts(
        F.when(has_duplicates, documents.utf8()), "keep_bitmap"
    ).cast("string")
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return documents.unnest_columns(
        documents.join_findings(documents.with_doc_key(docs), bitmaps),
        docs.columns,
        text=F.coalesce(filtered_text, "text"),
        n_lines=F.coalesce(n_newlines, F.lit(0)).cast("bigint") + 1,
        n_dropped=F.when(has_duplicates, F.col("n_dropped")).otherwise(0),
    )


def _extract_line_occurrences(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, document key and position of each line that meets ``min_chars``."""

    def meets_min_length(line: bytes) -> bool:
        if len(line) >= _MAX_UTF8_BYTES * min_chars:
            return True
        return len(line.decode(errors="replace")) >= min_chars

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, locations = bytearray(), []
            for _, doc_key, text_hash, text in documents.distinct_texts(batch):
                for position, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if meets_min_length(line):
                        digests += xxhash.xxh3_128_digest(line)
                        locations += (doc_key, text_hash, position)
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_keys, text_hashes, positions = (
                np.array(locations, np.int64).reshape(-1, 3).T
            )
            yield pa.record_batch(
                [
                    high,
                    low,
                    doc_keys,
                    text_hashes.astype(np.int32),
                    positions.astype(np.int32),
                ],
                names=["high", "low", *KEY, "position"],
            )

    return texts.mapInArrow(hash_lines, _OCCURRENCE_SCHEMA)


def _find_duplicate_occurrences(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and yield confirmed duplicates with ``sure`` set to true.

    The first and last line hash may span partition boundaries. Their occurrences in the first
    ``min_docs`` documents are yielded unresolved, and are the only rows buffered between batches.
    """

    def with_sure_flag(rows: pa.RecordBatch, is_confirmed: bool) -> pa.RecordBatch:
        return rows.append_column("sure", pa.array(np.full(len(rows), is_confirmed)))

    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        high, low, doc_key = (
            rows[name].to_numpy() for name in ("high", "low", "doc_key")
        )
        is_new_line = run_start_mask(high, low)
        is_new_doc = run_start_mask(high, low, doc_key)
        line_group = np.cumsum(is_new_line) - 1
        doc_group = np.cumsum(is_new_doc)
        rank = doc_group - doc_group[is_new_line][line_group]
        is_frequent = np.bincount(line_group[is_new_doc])[line_group] >= min_docs
        is_unresolved = ((line_group == 0) | (line_group == line_group[-1])) & (
            rank < min_docs
        )
        yield with_sure_flag(
            rows.filter(is_frequent & (rank > 0) & ~is_unresolved), True
        )
        buffered = [rows.filter(is_unresolved)]
    yield from (with_sure_flag(rows, False) for rows in buffered)


def _resolve_boundary_occurrences(
    unresolved: DataFrame, doc_order: Column, min_docs: int
) -> DataFrame:
    """Return the occurrences to drop among those left unresolved at partition boundaries.

    For each line, the input has at most ``min_docs`` documents per partition.
    """
    line_window = Window.partitionBy("high", "low")
    ranked = unresolved.withColumn(
        "rank", F.dense_rank().over(line_window.orderBy(doc_order))
    )
    counted = ranked.withColumn("n_docs", F.max("rank").over(line_window))
    return counted.filter(f"rank > 1 AND n_docs >= {min_docs}").select(*KEY, "position")


def _encode_bitmap(dropped_positions: np.ndarray) -> bytes:
    keep_mask = np.ones(dropped_positions.max() // 8 * 8 + 8, bool)
    keep_mask[dropped_positions] = False
    return zlib.compress(np.packbits(keep_mask, bitorder="little"))


def _filter_lines(text: bytes, bitmap: bytes) -> bytes:
    keep_mask = np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little"
    )
    return b"\n".join(compress(text.split(b"\n"), chain(keep_mask.tolist(), repeat(1))))
