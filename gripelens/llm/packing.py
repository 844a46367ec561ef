"""Best-fit packing of tokenised documents into training sequences, avoiding unnecessary splits.

The packing plan is built from a histogram of piece lengths, so its size depends on the sequence
length rather than the corpus size. Each piece is then assigned a slot by its rank among pieces of
the same length.
"""

import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gripelens.llm import arrays, fragments
from gripelens.llm.documents import nest_columns, unnest_columns, utf8
from gripelens.operators.relational import MAX_BROADCAST_KEYS
from gripelens.sources.frames import collect_small, create_small_df
from gripelens.sources.scratch import pin, pin_with_metrics

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_bytes binary"
)
_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, count bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_FRAGMENTS_PER_CALL = 256


class Slots(NamedTuple):
    """Slots for ``count`` equal-length pieces in consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    The first piece of a split document holds the remainder, and all others are full. Returns doc_id,
    piece (zero-based), start (token offset), length, and token_bytes (little-endian 32-bit ids).
    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are treated
    as regular documents. Special token strings within a text are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_sizes = _byte_level_sizes(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(tokenizer_json, token_sizes)
        for batch in batches:
            for block in fragments.split_into_blocks(
                batch["text"], fragments.BLOCK_BYTES
            ):
                doc_ids, texts = batch["doc_id"][block], batch["text"][block]
                portions = list(
                    fragments.split_into_blocks(texts, fragments.PORTION_BYTES)
                )
                for portion, token_ids in zip(
                    portions, encode([texts[p] for p in portions])
                ):
                    yield _split_into_pieces(
                        doc_ids[portion], token_ids, capacity, eos_id
                    )
                # Workers are reused, so Arrow would otherwise retain freed memory in later stages.
                pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based, leaving no gaps.

    Raises an error unless every length is between 1 and ``capacity``. Pieces of equal length are
    assigned slots in partition order, and duplicate rows each get their own slot. The pieces are
    materialised once, and shuffled only if there are too many partitions to broadcast their counts.
    """
    ranked, histogram = _rank_within_length(nest_columns(pieces, "length"))
    plan = plan_best_fit(histogram, capacity)
    slots = create_small_df(pieces.sparkSession, plan, _SLOT_SCHEMA)
    assigned = ranked.join(
        _broadcast_if_small(slots, len(plan)),
        F.expr(
            "length = slot_length AND rank >= first_rank AND rank < first_rank + count"
        ),
    )
    return unnest_columns(
        assigned,
        pieces.columns,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token_bytes, doc_ids and lengths, ordered by offset."""
    piece = F.struct("offset", "doc_id", "length", "token_bytes")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("p")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("p.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "token_bytes"
        ),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for a histogram of piece lengths using best-fit decreasing bin packing.

    Consecutive sequences with the same layout are processed as one group, so the running time does
    not depend on the piece counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan = []
    # Each group is (free tokens, first sequence, sequence count). The initial group has one empty
    # sequence per piece, an upper bound on the number needed.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_tokens, first_seq, n_available = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_tokens // length, n_pieces - n_placed)
            n_used = min(n_available, (n_pieces - n_placed) // per_sequence)
            count = n_used * per_sequence
            plan.append(
                Slots(
                    length,
                    n_placed,
                    count,
                    first_seq,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            n_placed += count
            if n_used < n_available:
                insort(groups, (free_tokens, first_seq + n_used, n_available - n_used))
            if free_tokens > per_sequence * length:
                insort(groups, (free_tokens - per_sequence * length, first_seq, n_used))
    return plan


def _rank_within_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Rank pieces of each length from 0 without a global sort, and build the length histogram."""
    # Equal-length pieces in a partition get consecutive row ids, so adding an offset gives the rank.
    position_cols = {
        "partition": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    numbered = pin(pieces.sortWithinPartitions("length").withColumns(position_cols))
    runs = numbered.groupBy("length", "partition").agg(
        F.count("*").alias("n"), F.min("row_no").alias("first_row_no")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("length").orderBy("partition")
    ) - F.col("n")
    runs = runs.withColumn("shift", n_preceding - F.col("first_row_no"))
    runs, metrics = pin_with_metrics(runs, runs="count(*)")
    histogram = dict(
        collect_small(runs.groupBy("length").sum("n"), "lengths", MAX_BROADCAST_KEYS)
    )
    joined = numbered.join(
        _broadcast_if_small(runs, metrics["runs"]), ["length", "partition"]
    )
    return joined.withColumn("rank", F.col("row_no") + F.col("shift")), histogram


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_KEYS else "shuffle_hash")


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_ids, offsets = arrays.flatten_lists(encoded)
    token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(_TOKEN_ID_DTYPE)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "token_bytes": arrays.binary_array(
                token_ids, arrays.lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _byte_level_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, or None if the tokenizer is incompatible.

    It must be a byte-level BPE tokenizer that encodes each ``WORD_PATTERN`` match independently.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    vocabulary = model["vocab"]
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int32
    )


def _build_encoder(
    tokenizer_json: str, token_sizes: np.ndarray | None
) -> Callable[[Sequence[pa.Array]], Iterator[pa.ListArray]]:
    """Build a per-task encoder. Byte-level tokenizers encode distinct fragments once per block."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: pa.BinaryScalar) -> np.ndarray:
        texts = [text.as_py().decode(errors="replace")]
        [encoding] = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode_individually(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(encode_text, texts), pa.list_(pa.int32()))

    def encode_concatenated(text_fragments: pa.Array) -> pa.ListArray:
        """Encode many fragments per call, then split the token ids at the fragments' byte offsets."""
        data, offsets = arrays.flatten_bytes(text_fragments)
        can_merge = fragments.spaced_word_start_mask(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_merge[::_FRAGMENTS_PER_CALL] = False
        merged = arrays.binary_array(data, offsets[np.append(~can_merge, True)])
        token_ids, _ = arrays.flatten_lists(encode_individually(merged))
        token_offsets = arrays.lengths_to_offsets(token_sizes[token_ids])
        if token_offsets[-1] != len(
            data
        ):  # Invalid UTF-8 was replaced, so offsets no longer align.
            return encode_individually(text_fragments)
        return arrays.list_array(token_ids, np.searchsorted(token_offsets, offsets))

    if token_sizes is None:
        return lambda portions: map(encode_individually, portions)
    return lambda portions: fragments.encode_in_portions(portions, encode_concatenated)
