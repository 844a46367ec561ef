"""Tests for sequence packing against the tokenizers library and naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gripelens.llm import packing, queries
from tests.llm import corpus


def compute_expected_chunks(
    rows: list[tuple], capacity: int, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list:
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            chunks.append((doc_id, chunk_index, start, end - start, token_bytes))
    return chunks


def compute_best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def assert_best_fit(placements: list[tuple], capacity: int) -> None:
    """Assert (sequence, offset, length) placements are contiguous and match best-fit bin loads."""
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert sorted(bin_loads.values()) == compute_best_fit_fills(
        [placement[2] for placement in placements], capacity
    )


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_naive_best_fit_decreasing(lengths):
    placements = [
        (run.first_sequence + row, run.first_offset + column * run.length, run.length)
        for run in packing.plan_best_fit(Counter(lengths), 24)
        for row, column in (
            divmod(index, run.per_sequence) for index in range(run.count)
        )
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert_best_fit(placements, 24)


def test_plan_size_is_bounded_for_large_chunk_counts():
    histogram = {length: 10**10 // length + length for length in range(1, 1025)}
    assert len(packing.plan_best_fit(histogram, 1024)) < 10_000


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        packing.plan_best_fit({length: 1}, 8)


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_are_chunked_packed_and_assembled(spark, file):
    rows = [
        (1, corpus.generate_text(9000, 1)),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    rows = corpus.with_edge_case_rows(rows)
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    chunks_df = packing.tokenize_and_split(docs_df, queries.tokenizer_path(file), 64, 2)
    packed_df = packing.pack(corpus.with_conflicting_columns(chunks_df), 64)
    actual = packed_df.collect()
    assert corpus.to_multiset(row[:5] for row in actual) == corpus.to_multiset(
        compute_expected_chunks(rows, 64, file)
    )
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in actual], 64)
    corpus.assert_conflicting_columns_preserved(actual)
    sequences = {
        row[0]: row.token_bytes
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[r.sequence_id].startswith(r.token_bytes, 4 * r.offset) for r in actual
    )


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = queries.tokenizer_path(queries.TOKENIZER_FILE)
    chunks_df = packing.tokenize_and_split(
        corpus.create_documents_df(spark, []), tokenizer_path, 8, 2
    )
    assert packing.pack(chunks_df, 8).collect() == []


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    actual = queries.best_fit_packing(spark, tiny_dir).collect()
    chunks = compute_expected_chunks(corpus.read_sample_rows(tiny_dir), 1024)
    expected = corpus.to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert corpus.to_multiset(row[:5] for row in actual) == expected
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in actual], 1024)


def test_tokenizes_block_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr("gripelens.llm.fragments.PORTION_BYTES", 40)
    rows = list(
        enumerate(
            [None, "", *(f"año {n}, same words " * n for n in range(30)), None, ""]
        )
    )
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    chunks_df = packing.tokenize_and_split(
        docs_df, queries.tokenizer_path(queries.TOKENIZER_FILE), 64, 2
    )
    assert sorted(map(tuple, chunks_df.collect())) == compute_expected_chunks(rows, 64)
