"""Compare distributed suffix array deduplication with a brute-force sliding window reference."""

import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gripelens.llm import exchange, queries, sorted_runs
from gripelens.llm.exchange import ExchangeSizing
from gripelens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import corpus

# Use many blocks, a multi-hop shuffle and a low hot-key threshold.
SMALL_SIZING = ExchangeSizing(cell_bytes=40_000, fan_out=8, crowd=6, cells_per_task=1)
# Variants where each task splits its bin into cells, after a single-hop or multi-hop shuffle.
BINNED_SIZING = replace(SMALL_SIZING, cells_per_task=24)
MULTI_HOP_BINNED_SIZING = replace(SMALL_SIZING, fan_out=2, cells_per_task=4)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, kept_bytes, tuple((run[0], run[-1] + 1) for run in runs))
        )
    return results


def generate_overlapping_texts() -> list[tuple]:
    """Build texts from random slices of shared sources to get duplicates of varying length."""
    rng = random.Random(7)
    two_symbol_text = "".join(rng.choices("a\x00", weights=[1, 9], k=400))
    sources = [
        corpus.generate_text(120, "source"),
        two_symbol_text,
        "=" * 400,
        "abc" * 130,
    ]

    def sample_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(10, 110)] + corpus.generate_text(
            1, rng.random()
        )

    return [
        (rng.randrange(10**6), "".join(sample_fragment() for _ in range(6)))
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "window, sizing",
    [
        (50, ExchangeSizing()),
        (50, SMALL_SIZING),
        (17, SMALL_SIZING),
        (17, BINNED_SIZING),
        (50, MULTI_HOP_BINNED_SIZING),
    ],
)
def test_overlapping_texts_and_edge_cases_match_brute_force(spark, window, sizing):
    rows = corpus.with_edge_case_rows(generate_overlapping_texts())
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    result_rows = remove_repeated_bytes(docs_df, window, sizing).collect()
    actual = (
        (r.doc_id, r.kept_bytes, tuple(map(tuple, r.removed_spans)))
        for r in result_rows
    )
    assert corpus.to_multiset(actual) == corpus.to_multiset(
        brute_force_dedup(rows, window)
    )
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_handles_long_texts_and_window_length_boundary(spark):
    long_text = corpus.generate_text(40_000, "long").replace("é", "e")
    rows = [
        (1, long_text),
        (2, f"#{long_text[65_500:65_550]}#{long_text[1000:1049]}#"),
        (3, f"{long_text[5:]}#{long_text[:150_000]}"),
        (4, "z" * 150_000),
        (5, "z" * 70_000),
    ]
    result_rows = remove_repeated_bytes(
        corpus.create_documents_df(spark, rows)
    ).collect()
    expected = {
        1: long_text,
        2: f"##{long_text[1000:1049]}#",
        3: "#",
        4: "z" * 150_000,
        5: "",
    }
    assert {row.doc_id: row.kept_bytes.decode() for row in result_rows} == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus.create_documents_df(spark, [])).collect() == []


WORDS_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)


@given(
    st.lists(st.lists(WORDS_STRATEGY, min_size=1).map(sorted), min_size=1, max_size=9)
)
def test_loser_tree_merge_returns_sorted_order_and_common_prefix_lengths(runs):
    matrices = [np.array(run, np.uint8) for run in runs]
    prefix_lengths, suffixes = zip(*map(sorted_runs.front_code, matrices))
    encoded = (np.concatenate(prefix_lengths), b"".join(suffixes), 5)
    order, lcp_array = sorted_runs.merge_runs(list(map(len, runs)), *encoded)
    merged = sorted_runs.front_decode(*encoded)[order]
    assert merged.tolist() == sorted(word for run in runs for word in run)
    assert lcp_array.tolist() == sorted_runs.common_prefix_lengths(merged).tolist()


@pytest.mark.parametrize(
    "cells, hops", [(1, 1), (512, 1), (12_000, 1), (13_000, 2), (10**8, 3)]
)
def test_route_allocates_enough_cells_within_per_task_limit(spark, cells, hops):
    sizing = ExchangeSizing()
    mark_dtype = np.dtype(exchange.MARK_FIELDS)
    route = sizing.route(
        spark.range(0), cells * sizing.cell_records(mark_dtype), mark_dtype
    )
    assert route.hops == hops and route.base <= sizing.fan_out
    assert cells <= route.n_cells <= route.tasks * sizing.cells_per_task


@pytest.mark.parametrize("cells_per_task", [1, 4, 24])
def test_duplicate_and_hot_key_detection_use_global_counts(spark, cells_per_task):
    rng = random.Random(8)
    values = [0] * 3000 + [int(rng.paretovariate(0.25)) % 2**40 for _ in range(6000)]
    mark_dtype = np.dtype(exchange.MARK_FIELDS)

    def build_marks(batch):
        marks = np.zeros(len(batch), mark_dtype)
        marks["fingerprint"], marks["doc_key"] = batch["value"], batch["doc_key"]
        return np.array_split(marks, 10)

    df = spark.createDataFrame(enumerate(values), "doc_key bigint, value bigint")
    df = df.selectExpr("*", "0 AS text_hash")
    sizing = ExchangeSizing(8000, 3, 10, cells_per_task)
    duplicates_df = exchange.find_duplicate_marks(
        df, build_marks, mark_dtype, len(values), sizing
    )
    counts = Counter(values)
    expected = {
        (value, counts[value] >= 10, key)
        for key, value in enumerate(values)
        if counts[value] > 1
    }
    assert {row[:3] for row in duplicates_df.collect()} == expected


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = corpus.read_sample_rows(tiny_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = (
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in brute_force_dedup(rows, 50)
    )
    assert corpus.to_multiset(
        queries.suffix_array_dedup(spark, tiny_dir).collect()
    ) == corpus.to_multiset(expected)
