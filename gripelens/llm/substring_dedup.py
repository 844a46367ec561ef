"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compact windows give every run of words a min-hash signature per band (see ``compact_windows``).
   Among identical documents only the first is processed, and the others are one passage each.
2. For a rare signature, each document that has it is paired with all earlier ones that do.
3. For a frequent signature, the shingles around its min-hash are shuffled to one task, which
   searches all earlier documents with that signature for the source of each run (see ``holders``).
   A passage shared by a million documents thus yields a million pairs rather than a trillion, and
   a shared line does not mask the actual source.
4. Each candidate pair is verified against the full texts.

Every exact duplicate is found. A near duplicate must share a signature with its source, which has a
probability of about 95% for the shortest passage at similarity 0.8, and more for longer or more
similar passages.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gripelens.llm import arrays, documents, exchange
from gripelens.llm.compact_windows import compute_window_signatures
from gripelens.llm.documents import KEY
from gripelens.llm.exchange import ExchangeSizing
from gripelens.llm.holders import find_sources
from gripelens.llm.passages import PassageRule, remove_word_spans

# A mark represents an interval of word runs whose first min-hash is at ``centre``.
_MARK_DTYPE = np.dtype([*exchange.MARK_FIELDS, ("centre", "i4")])
_BYTES_PER_WORD = 6
_BLOCK_SHINGLES = 2**16
# Up to this many documents per signature, verifying all pairs is cheaper than searching for sources.
_FREQUENT_SIGNATURE_THRESHOLD = 4
_SALT_BUCKETS = 1024
# Wide enough to distinguish the shingles within one pair of texts.
_SHORT_HASH_DTYPE = np.uint32

_KEY_FIELDS = {"doc_key": pa.int64(), "text_hash": pa.int32()}
# The ``KEY`` of a candidate source, and that of the later document (follower) that may duplicate it.
_PAIR_SCHEMA = pa.schema(
    {**_KEY_FIELDS, "follower_key": pa.int64(), "follower_hash": pa.int32()}
)
_CONTEXT_SCHEMA = pa.schema(
    [*_PAIR_SCHEMA, ("min_hash", pa.int64()), ("context", pa.binary())]
)
_SOURCE_SCHEMA = pa.schema(
    {**_KEY_FIELDS, "source_id": pa.int64(), "source": pa.binary()}
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "similarity": pa.float64(),
        "source_id": pa.int64(),
    }
)
_PASSAGE_SCHEMA = pa.schema([*_KEY_FIELDS.items(), *_PASSAGE_TYPE])
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
        "source_ids": pa.list_(pa.int64()),
    }
)
_RESULT_TYPE = pa.struct({"kept": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    sizing: ExchangeSizing = ExchangeSizing(),
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed and listed in ``removed_spans``.

    A passage is removed if an input document with a smaller id contains a near duplicate of it under
    ``rule``. Duplicates within a document or among rows that share an id are kept. Rows without an
    id, and null, empty or short texts, are returned unchanged.

    Each span is a maximal removed range: its start and exclusive end in words, the similarity of its
    best match, and the source_ids of the earlier documents that it was verified against.
    """
    keyed_df = documents.with_doc_key(docs)
    duplicates_df, n_bytes = documents.find_exact_duplicates(keyed_df)
    # All five joins reuse one shuffle of the texts, as long as nothing is materialised between them.
    unique_df = documents.join_findings(keyed_df, duplicates_df, "anti")
    candidates_df = _join_windows(unique_df, n_bytes, rule, sizing)
    pairs_df = _find_candidate_pairs(
        documents.join_findings(keyed_df, candidates_df, "inner"), rule
    )
    sources_df = _gather_source_shingles(
        documents.join_findings(keyed_df, pairs_df, "inner"), rule
    )
    verified_df = _verify_passages(
        documents.join_findings(keyed_df, sources_df, "inner"), rule
    )
    matches_df = verified_df.groupBy(*KEY).agg(
        F.collect_set(F.struct(*_PASSAGE_TYPE.names)).alias("passages")
    )
    matches_df = matches_df.unionByName(duplicates_df, allowMissingColumns=True)

    def deduplicate_text(
        text: pa.Scalar, passages: pa.ListScalar, first_id: pa.Scalar
    ) -> tuple | None:
        if not (text.is_valid and first_id.is_valid):
            return _remove_passages(text.as_py(), passages) if text.is_valid else None
        n_words = len(text.as_py().split())
        full_passage = pa.scalar(
            [(0, n_words, 1.0, first_id.as_py())], pa.list_(_PASSAGE_TYPE)
        )
        return (
            _remove_passages(text.as_py(), full_passage)
            if n_words >= rule.min_words
            else None
        )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate_udf(
        texts: pa.Array, passage_lists: pa.Array, first_ids: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(deduplicate_text, texts, passage_lists, first_ids), _RESULT_TYPE
        )

    has_match = F.expr(
        "(passages IS NOT NULL OR first_id IS NOT NULL) AND doc_id IS NOT NULL"
    )
    result = deduplicate_udf(
        F.when(has_match, documents.utf8()), "passages", "first_id"
    )
    return documents.unnest_columns(
        documents.join_findings(keyed_df, matches_df).withColumn("outcome", result),
        docs.columns,
        text=F.coalesce(F.col("outcome.kept").cast("string"), "text"),
        removed_spans=F.coalesce("outcome.spans", F.array()),
    )


def _join_windows(
    texts_df: DataFrame, n_bytes: int, rule: PassageRule, sizing: ExchangeSizing
) -> DataFrame:
    """Return each document's followers for rare signatures and window centres for frequent ones."""

    def iter_band_marks(block: list[tuple]) -> Iterator[np.ndarray]:
        doc_keys, text_hashes, shingles = zip(*block)
        tokens = np.concatenate(shingles)
        offsets = arrays.lengths_to_offsets(list(map(len, shingles)))
        for band in range(rule.bands):
            seeds = range(band * rule.band_hashes, (band + 1) * rule.band_hashes)
            windows, signatures = compute_window_signatures(
                tokens, offsets, rule.width, seeds
            )
            row = offsets.searchsorted(windows.first, "right") - 1
            marks = np.zeros(len(row), _MARK_DTYPE)
            marks["fingerprint"] = signatures
            marks["doc_key"], marks["text_hash"] = np.take(doc_keys, row), np.take(
                text_hashes, row
            )
            marks["centre"] = windows.centre - offsets[row]
            yield marks

    def iter_marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        block, n_shingles = [], 0
        for _, doc_key, text_hash, text in documents.distinct_texts(batch):
            block.append((doc_key, text_hash, shingles := rule.shingles(text)))
            n_shingles += len(shingles)
            if n_shingles >= _BLOCK_SHINGLES:
                yield _order_by_document(list(iter_band_marks(block)))
                block, n_shingles = [], 0
        if block:
            yield _order_by_document(list(iter_band_marks(block)))

    n_marks = (
        rule.bands * rule.band_hashes * 2 * n_bytes / _BYTES_PER_WORD / (rule.width + 1)
    )
    candidates_df = exchange.find_duplicate_marks(
        texts_df, iter_marks, _MARK_DTYPE, n_marks, sizing, _build_candidates
    )
    follower = F.when(F.isnull("centre"), F.struct(*_PAIR_SCHEMA.names[2:]))
    return candidates_df.groupBy(*KEY).agg(
        F.collect_set(follower).alias("followers"),
        F.collect_set("centre").alias("centres"),
    )


def _order_by_document(band_marks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the marks of all bands and sort them by document for better compression."""
    marks = arrays.joined(band_marks)
    return marks.take(np.argsort(marks["doc_key"], kind="stable"))


def _build_candidates(marks: np.ndarray) -> pa.Table:
    """Return one cell's document pairs for rare signatures and window centres for frequent ones."""
    marks, group_starts = exchange.sort_by_fingerprint(marks)
    is_new_document = arrays.run_start_mask(
        group_starts, *(marks[name] for name in KEY)
    )
    n_documents = np.bincount(group_starts[is_new_document])[group_starts]
    is_frequent = marks["crowded"] | (n_documents > _FREQUENT_SIGNATURE_THRESHOLD)
    rare_marks, group_starts = exchange.sort_by_fingerprint(
        marks.compress(is_new_document & ~is_frequent)
    )
    n_earlier = np.arange(len(rare_marks)) - group_starts
    sources = rare_marks.take(arrays.concat_ranges(group_starts, n_earlier))
    followers = rare_marks.repeat(n_earlier)
    is_later = followers["doc_key"] > sources["doc_key"]
    keys = [side[name][is_later] for side in (sources, followers) for name in KEY]
    centres = arrays.as_table(marks.compress(is_frequent)).select([*KEY, "centre"])
    return pa.concat_tables(
        [pa.table(keys, schema=_PAIR_SCHEMA), centres], promote_options="default"
    )


def _find_candidate_pairs(candidates_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the pairs to verify, from rare signatures and from searching frequent ones.

    Rare-signature pairs pass through in salted groups, since reading the input a second time would
    recompute the windows.
    """
    radius = rule.width + rule.width // 2

    def iter_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, doc_key, text_hash, text in documents.distinct_texts(batch):
                for follower in batch["followers"][row].as_py():
                    yield doc_key, text_hash, *follower.values(), text_hash % _SALT_BUCKETS, None
                if not (centres := batch["centres"][row].as_py()):
                    continue
                shingles = rule.shingles(text)
                padded = np.pad(shingles.astype(_SHORT_HASH_DTYPE), radius)
                contexts = (
                    padded[centre : centre + 2 * radius + 1].tobytes()
                    for centre in centres
                )
                for min_hash, context in set(
                    zip(shingles[centres].view("i8").tolist(), contexts)
                ):
                    yield doc_key, text_hash, None, None, min_hash, context

    def find_group_pairs(group: pa.Table) -> pa.Table:
        rare_pairs = group.filter(group["context"].is_null()).select(_PAIR_SCHEMA.names)
        if len(group) - len(rare_pairs) < 2:
            return rare_pairs
        group = group.filter(group["context"].is_valid())
        group = group.sort_by([(name, "ascending") for name in (*KEY, "context")])
        keys = [group[name].to_numpy() for name in KEY]
        data, _ = arrays.flatten_bytes(group["context"].combine_chunks())
        matches = find_sources(
            keys[0], data.view(_SHORT_HASH_DTYPE).reshape(len(group), -1), rule
        )
        followers, sources = np.fromiter(matches, (np.int64, 2)).T
        columns = [key[side] for side in (sources, followers) for key in keys]
        return pa.concat_tables(
            [rare_pairs, pa.table(columns, schema=rare_pairs.schema)]
        )

    contexts_df = candidates_df.mapInArrow(
        lambda batches: arrays.record_batches(iter_contexts(batches), _CONTEXT_SCHEMA),
        from_arrow_schema(_CONTEXT_SCHEMA),
    )
    return (
        contexts_df.groupBy("min_hash")
        .applyInArrow(find_group_pairs, from_arrow_schema(_PAIR_SCHEMA))
        .distinct()
    )


def _gather_source_shingles(pairs_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the shingles of each candidate source, keyed by the follower's ``KEY``."""

    def iter_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_key, _, shingles, *follower in _iter_shingled_rows(
            batches, rule, *_PAIR_SCHEMA.names[2:]
        ):
            yield *follower, doc_key, shingles.tobytes()

    return pairs_df.mapInArrow(
        lambda batches: arrays.record_batches(iter_sources(batches), _SOURCE_SCHEMA),
        from_arrow_schema(_SOURCE_SCHEMA),
    )


def _verify_passages(followers_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Compare each follower with its candidate sources and return the matching passages."""

    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *key, shingles, source_id, source in _iter_shingled_rows(
            batches, rule, "source_id", "source"
        ):
            for passage in rule.passages(
                shingles, np.frombuffer(source, _SHORT_HASH_DTYPE)
            ):
                yield *key, *passage, source_id

    return followers_df.mapInArrow(
        lambda batches: arrays.record_batches(iter_passages(batches), _PASSAGE_SCHEMA),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], rule: PassageRule, *columns: str
) -> Iterator[tuple]:
    """Yield the ``KEY``, short shingle hashes and ``columns`` of each distinct row.

    The last text's shingles are cached, since consecutive rows often have the same text.
    """
    get_shingles = lru_cache(1)(
        lambda text: rule.shingles(text).astype(_SHORT_HASH_DTYPE)
    )
    for batch in batches:
        for row, doc_key, text_hash, text in documents.distinct_texts(batch, *columns):
            yield doc_key, text_hash, get_shingles(text), *(
                batch[name][row].as_py() for name in columns
            )


def _remove_passages(text: bytes, passages: pa.ListScalar) -> tuple[bytes, list[tuple]]:
    """Remove ``passages`` from ``text``. Return the remaining text and the merged removed spans."""
    starts, ends, similarities, source_ids = arrays.structs_to_columns(passages)
    merged_starts, merged_ends = arrays.merge_intervals(starts, ends)
    order = np.argsort(starts)
    groups = np.split(order, starts[order].searchsorted(merged_starts[1:]))
    spans = [
        (
            start,
            end,
            similarities[indices].max(),
            sorted(set(source_ids[indices].tolist())),
        )
        for start, end, indices in zip(
            merged_starts.tolist(), merged_ends.tolist(), groups
        )
    ]
    return remove_word_spans(text, merged_starts, merged_ends), spans
