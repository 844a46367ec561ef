"""Exact substring deduplication: remove byte strings of a given length found in earlier documents.

A distributed merge sort builds the relevant part of the corpus's suffix array:

1. Among identical documents only the first is processed. Only suffixes at anchors are sorted (see
   ``anchors``), and only those whose leading bytes occur more than once, as determined by a
   fingerprint shuffle. None of these filters loses a match.
2. Each task sorts its suffixes and shuffles them to their cells as front-coded runs.
3. Each cell merges its runs with a loser tree that skips known common prefixes, and derives the
   duplicate strings from the resulting LCP array.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gripelens.llm import arrays, documents, exchange
from gripelens.llm.anchors import Anchors, core_bytes, find_anchors
from gripelens.llm.documents import KEY, KEY_SCHEMA
from gripelens.llm.exchange import ExchangeSizing
from gripelens.llm.suffixes import SPAN_DTYPE, SuffixSorter

_MARK_DTYPE = np.dtype(exchange.MARK_FIELDS)
_STRETCH_BYTES = 2**16
_SHORT_CORES = 2**31

# A shuffle block holds either a run of suffixes or packed spans already identified as duplicates.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("address", "size"), pa.int64())
    | dict.fromkeys(("places", "letters", "spans"), pa.binary())
)
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int, echoes boolean"
_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sizing: ExchangeSizing = ExchangeSizing()
) -> DataFrame:
    """Return every row of ``docs`` with its deduplicated ``kept_bytes`` and its ``removed_spans``.

    A byte is removed if it lies in a substring of ``min_bytes`` (16 to 255) that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross
    document boundaries. Duplicates within a document or among rows that share an id are kept, and
    rows without an id are left intact. A null text is treated as empty.

    The spans are the maximal removed ranges, as structs of start and exclusive end in UTF-8 bytes.
    They may split a multi-byte character, which is why ``kept_bytes`` is binary.
    """
    if not 16 <= min_bytes <= 255:
        raise ValueError("min_bytes must be from 16 to 255")
    keyed_df = documents.with_doc_key(docs)
    duplicates_df, n_bytes = documents.find_exact_duplicates(keyed_df)
    n_anchors = 2 * n_bytes / (min_bytes - core_bytes(min_bytes) + 2)
    # All three joins reuse one shuffle of the texts, as long as nothing is materialised between them.
    unique_df = documents.join_findings(keyed_df, duplicates_df, "anti")
    cores_df = _find_repeated_cores(unique_df, min_bytes, n_anchors, sizing)
    candidates_df = documents.join_findings(keyed_df, cores_df, "inner")
    spans_by_doc = _find_repeated_spans(
        candidates_df, min_bytes, n_anchors, sizing
    ).groupBy(*KEY)
    matches_df = spans_by_doc.agg(
        F.collect_list(F.struct("start", "end", "echoes")).alias("spans")
    )
    matches_df = matches_df.unionByName(duplicates_df, allowMissingColumns=True)

    @F.arrow_udf(
        "struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>"
    )
    def deduplicate_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        results = (
            _remove_spans(text.as_py(), spans) if text.is_valid else None
            for text, spans in pairs
        )
        return pa.array(results, _RESULT_TYPE)

    has_match = F.expr("spans IS NOT NULL AND doc_id IS NOT NULL")
    result = deduplicate_udf(F.when(has_match, documents.utf8()), "spans")
    byte_length = F.octet_length("text").cast("bigint")
    full_span = F.struct(
        F.lit(0).cast("bigint").alias("start"), byte_length.alias("end")
    )
    fully_removed = F.struct(
        F.lit(b"").alias("kept"), F.array(full_span).alias("spans")
    )
    is_exact_duplicate = (F.col("doc_id") > F.col("first_id")) & (
        byte_length >= min_bytes
    )
    result = F.when(is_exact_duplicate, fully_removed).otherwise(result)
    return documents.unnest_columns(
        documents.join_findings(keyed_df, matches_df).withColumn("outcome", result),
        docs.columns,
        kept_bytes=F.coalesce("outcome.kept", documents.utf8()),
        removed_spans=F.coalesce("outcome.spans", F.array()),
    )


def _iter_overlapping_chunks(
    text: bytes, window: int
) -> Iterator[tuple[int, bytes, Anchors]]:
    """Split ``text`` into overlapping chunks to bound memory. Each window is in exactly one chunk."""
    for start in range(0, len(text) - window + 1, _STRETCH_BYTES):
        chunk = text[start : start + _STRETCH_BYTES + window - 1]
        yield start, chunk, find_anchors(chunk, window)


def _find_repeated_cores(
    texts_df: DataFrame, window: int, n_anchors: float, sizing: ExchangeSizing
) -> DataFrame:
    """Return each document's cores that occur more than once in the corpus.

    Within a document, 31 bits are enough to identify a core that is not a hot key: a hash collision
    only adds an extra suffix to the sort.
    """

    def iter_marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, doc_key, text_hash, text in documents.distinct_texts(batch):
            for _, _, anchors in _iter_overlapping_chunks(text, window):
                marks = np.zeros(len(anchors.fingerprint), _MARK_DTYPE)
                marks["fingerprint"] = anchors.fingerprint
                marks["doc_key"], marks["text_hash"] = doc_key, text_hash
                yield marks

    marks_df = exchange.find_duplicate_marks(
        texts_df, iter_marks, _MARK_DTYPE, n_anchors, sizing
    )
    short_fingerprint = (F.col("fingerprint") % _SHORT_CORES).cast("int")
    return marks_df.groupBy(*KEY).agg(
        F.collect_set(F.when(~F.col("crowded"), short_fingerprint)).alias(
            "plain_cores"
        ),
        F.collect_set(F.when(F.col("crowded"), F.col("fingerprint"))).alias(
            "crowded_cores"
        ),
    )


def _find_repeated_spans(
    candidates_df: DataFrame, window: int, n_anchors: float, sizing: ExchangeSizing
) -> DataFrame:
    """Sort the suffixes at the listed cores and return the spans that occur in earlier documents."""
    record_dtype = SuffixSorter.record_type(window)
    route = sizing.route(candidates_df, n_anchors, record_dtype)
    sorter = SuffixSorter(window, route)

    def iter_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row, doc_key, text_hash, text in documents.distinct_texts(batch):
            plain_cores, hot_cores = (
                np.sort(batch[name][row].values.to_numpy())
                for name in ("plain_cores", "crowded_cores")
            )
            for start, chunk, anchors in _iter_overlapping_chunks(text, window):
                is_hot = _isin_sorted(anchors.fingerprint, hot_cores)
                is_candidate = is_hot | _isin_sorted(
                    anchors.fingerprint % _SHORT_CORES, plain_cores
                )
                records = sorter.cut(
                    chunk, Anchors(*(field[is_candidate] for field in anchors))
                )
                records["doc_key"], records["text_hash"] = doc_key, text_hash
                records["crowded"] = is_hot[is_candidate]
                records["position"] += start
                yield records

    def pack_blocks(records: np.ndarray, spans: np.ndarray, hop: int) -> pa.Table:
        span_blocks = (
            {
                "address": address,
                "size": len(indices),
                "spans": exchange.pack(spans.take(indices)),
            }
            for address, indices in route.deal(
                spans["doc_key"] ^ spans["text_hash"], hop
            )
        )
        return pa.Table.from_pylist(
            [*sorter.runs(records, hop), *span_blocks], _SHUFFLE_BLOCK_SCHEMA
        )

    def unpack_blocks(blocks: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        spans = [
            exchange.unpack(packed.as_py(), SPAN_DTYPE)
            for packed in blocks["spans"].drop_null()
        ]
        return blocks.filter(pc.is_valid(blocks["places"])), spans

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_records(batch))
        for block in arrays.coalesce_chunks(chunks, route.block_records):
            for records, spans in sorter.presort(block, route.block_records):
                yield from pack_blocks(records, spans, 0).to_batches()

    def combine_blocks(blocks: pa.Table, hop: int) -> pa.Table:
        runs, spans = unpack_blocks(blocks)
        merged = (
            sorter.merge(runs, decode=True)[0]
            if len(runs)
            else np.empty(0, record_dtype)
        )
        records, new_spans = sorter.collapse(merged)
        return pack_blocks(records, arrays.joined([*spans, new_spans]), hop)

    def reduce_cell(cell: pa.Table) -> pa.Table:
        runs, spans = unpack_blocks(cell)
        if len(runs):
            spans.append(sorter.repeated_spans(*sorter.merge(runs, decode=False)))
        return arrays.as_table(arrays.joined(spans))

    blocks_df = candidates_df.sortWithinPartitions(*KEY).mapInArrow(
        map_partition, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )
    return route.deliver(blocks_df, combine_blocks, reduce_cell, _SPAN_SCHEMA)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values, "right") > sorted_values.searchsorted(
        values
    )


def _remove_spans(
    text: bytes, spans: pa.ListScalar
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove ``spans`` from ``text``. Return the remaining bytes and the merged removed spans."""
    starts, ends, has_repeats = arrays.structs_to_columns(spans)
    if has_repeats.any():
        patterns = {
            text[start:end]
            for start, end in zip(starts[has_repeats], ends[has_repeats])
        }
        repeat_starts, repeat_ends = np.fromiter(
            _find_occurrences(text, patterns), (np.int32, 2)
        ).T
        starts, ends = np.append(starts, repeat_starts), np.append(ends, repeat_ends)
    starts, ends = (bounds.tolist() for bounds in arrays.merge_intervals(starts, ends))
    kept_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return kept_bytes, list(zip(starts, ends))


def _find_occurrences(text: bytes, patterns: set[bytes]) -> Iterator[tuple[int, int]]:
    """Yield the start and end of every occurrence of any of ``patterns``, in a single pass."""
    min_length = min(map(len, patterns))
    by_prefix = defaultdict(list)
    for pattern in patterns:
        by_prefix[pattern[:min_length]].append(pattern)
    for start in range(len(text) - min_length + 1):
        for pattern in by_prefix.get(text[start : start + min_length], ()):
            if text.startswith(pattern, start):
                yield start, start + len(pattern)
