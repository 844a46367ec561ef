"""Tests for compact windows against brute force, and passage removal on injected duplicates."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gripelens.llm import holders, passages, queries
from gripelens.llm.arrays import lengths_to_offsets
from gripelens.llm.compact_windows import compact_windows
from gripelens.llm.exchange import ExchangeSizing
from gripelens.llm.passages import PassageRule
from gripelens.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpus


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def extract_ngrams(words: list[bytes], length: int = 50) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_removed_word_positions(row) -> set[int]:
    return {
        position
        for span in row.removed_spans
        for position in range(span.start, span.end)
    }


def assert_removed_spans_valid(input_rows: list[tuple], result_rows: list) -> None:
    """Assert exact duplicates of earlier passages are removed and spans resemble their sources."""
    words_by_doc = {doc_id: tokenize(text) for doc_id, text in input_rows}
    first_doc_by_ngram = {
        ngram: n
        for n in sorted(words_by_doc, reverse=True)
        for ngram in extract_ngrams(words_by_doc[n])
    }
    assert len(result_rows) == len(input_rows)
    for row in result_rows:
        words, removed_positions = words_by_doc[row.doc_id], get_removed_word_positions(
            row
        )
        duplicate_starts = (
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if first_doc_by_ngram[ngram] < row.doc_id
        )
        assert all(
            removed_positions.issuperset(range(start, start + 50))
            for start in duplicate_starts
        )
        for span in row.removed_spans:
            assert span.end - span.start >= 50 and span.similarity >= 0.8
            assert max(span.source_ids) < row.doc_id
            source_shingles = {
                shingle
                for n in span.source_ids
                for shingle in extract_ngrams(words_by_doc[n], 5)
            }
            span_shingles = extract_ngrams(words[span.start : span.end], 5)
            assert {span_shingles[0], span_shingles[-1]} <= source_shingles
            assert len(source_shingles.intersection(span_shingles)) >= 0.75 * len(
                set(span_shingles)
            )


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=40), min_size=1), st.integers(1, 8)
)
def test_windows_cover_each_subsequence_once_by_leftmost_minimum(hashes_per_doc, width):
    hashes = np.array(
        [value for doc_hashes in hashes_per_doc for value in doc_hashes], np.int64
    )
    offsets = lengths_to_offsets(list(map(len, hashes_per_doc)))
    windows = zip(*compact_windows(hashes, offsets, width))
    actual = [
        (start, min_index)
        for first, last, min_index in windows
        for start in range(first, last + 1)
    ]
    starts = (
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - width + 1)
    )
    assert actual == [
        (start, start + hashes[start : start + width].argmin()) for start in starts
    ]


NGRAM_STRATEGY = st.lists(st.integers(1, 9), min_size=8, max_size=8)


@given(NGRAM_STRATEGY, NGRAM_STRATEGY)
def test_verify_uses_jaccard_similarity_of_shingle_sets(target, source):
    rule = PassageRule(min_words=8, shingle_words=1, min_similarity=0.5)
    start = np.array([0])
    actual = rule.verify(
        np.array(target, np.uint64), start, np.array(source, np.uint64), start
    )
    similarity = len(set(target) & set(source)) / len(set(target) | set(source))
    is_match = similarity >= 0.5 and {target[0], target[-1]} <= set(source)
    assert actual.passages == ([(0, 8, similarity)] if is_match else [])


@pytest.mark.parametrize(
    "sizing",
    [
        ExchangeSizing(),
        *(
            ExchangeSizing(cell_bytes=4000, fan_out=4, crowd=4, cells_per_task=n)
            for n in (1, 24)
        ),
    ],
)
def test_removes_exact_duplicates_despite_partially_overlapping_documents(
    spark, sizing
):
    rng = random.Random(9)
    source_words = corpus.generate_text(200, "source").split()
    rows = [(n, " ".join(source_words[n : n + 40])) for n in range(0, 160, 2)]
    for n in range(200, 260):
        start = rng.randrange(140)
        passage = " ".join(source_words[start : start + rng.randint(45, 60)])
        rows.append(
            (
                n,
                f"{corpus.generate_text(n % 3 * 20, n)} {passage} {corpus.generate_text(n % 2 * 20, -n)}",
            )
        )
    # The first text contains every shingle of the later ones, but none of their 50-grams.
    repetitive_texts = [
        "a b c d e f g " * 4 + "a b c d e f " * 5,
        *["a b c d e f g " * 30] * 2,
    ]
    rows += [(n, f"{text} {n}") for n, text in enumerate(repetitive_texts, 300)]
    actual = remove_repeated_passages(
        corpus.create_documents_df(spark, rows), sizing=sizing
    ).collect()
    assert_removed_spans_valid(rows, actual)
    assert sum(bool(row.removed_spans) for row in actual) >= 10


def test_removes_lightly_edited_but_not_heavily_edited_passages(spark):
    rows = []
    for n in range(100):
        passage = corpus.generate_text(70, n).split()
        lightly_edited = [*passage[:35], "edited", *passage[36:]]
        heavily_edited = [
            "other" if position % 12 == 0 else word
            for position, word in enumerate(passage)
        ]
        for doc_id, words in (
            (n, passage),
            (1000 + n, lightly_edited),
            (2000 + n, heavily_edited),
        ):
            padding = corpus.generate_text(
                30, ("before", doc_id)
            ), corpus.generate_text(30, ("after", doc_id))
            rows.append((doc_id, f" {' '.join(words)} ".join(padding)))
    actual = remove_repeated_passages(corpus.create_documents_df(spark, rows)).collect()
    matched_rows = [row for row in actual if row.removed_spans]
    assert len(matched_rows) >= 93 and all(
        1000 <= row.doc_id < 2000 for row in matched_rows
    )
    assert all(
        get_removed_word_positions(row) <= set(range(30, 100)) for row in matched_rows
    )


@pytest.mark.parametrize("cells_per_task", [1, 24])
def test_large_near_duplicate_cluster_leaves_only_first_document_unchanged(
    spark, cells_per_task
):
    words = corpus.generate_text(96, "crowd").split()
    rows = [(n, " ".join([*words[:48], f"edit{n}", *words[49:]])) for n in range(300)]
    sizing = ExchangeSizing(
        cell_bytes=20_000, fan_out=4, crowd=16, cells_per_task=cells_per_task
    )
    actual = remove_repeated_passages(
        corpus.create_documents_df(spark, rows), sizing=sizing
    ).collect()
    assert [row.doc_id for row in actual if not row.removed_spans] == [0]


@pytest.mark.parametrize(
    "n_lines, sizing",
    [
        (2, ExchangeSizing()),
        (20, ExchangeSizing()),
        (20, ExchangeSizing(cell_bytes=40_000, fan_out=4, crowd=4)),
    ],
)
def test_removes_near_duplicates_despite_documents_sharing_only_a_prefix(
    spark, n_lines, sizing
):
    near_duplicates, partial_matches = [], []
    for n in range(60):
        # Synthetic passages, each duplicated with one word substituted or inserted.
        words = corpus.generate_text(50, ("hidden", n)).split()
        edited = [*words[:40], "edited", *words[40 + n % 2 :]]
        near_duplicates += [
            (10_000 + n, " ".join(words)),
            (20_000 + n, " ".join(edited)),
        ]
        for doc_id in range(n * n_lines, (n + 1) * n_lines):
            partial_matches.append(
                (
                    doc_id,
                    " ".join([*words[:35], corpus.generate_text(15, ("rest", doc_id))]),
                )
            )

    def get_modified_texts(rows: list[tuple]) -> dict:
        result_rows = remove_repeated_passages(
            corpus.create_documents_df(spark, rows), sizing=sizing
        ).collect()
        return {row.doc_id: row.text for row in result_rows if row.removed_spans}

    baseline = get_modified_texts(near_duplicates)
    actual = get_modified_texts(partial_matches + near_duplicates)
    assert len(baseline) >= 50 and baseline.items() <= actual.items()
    assert min(actual) >= 20_000 and set(actual.values()) == {""}


def test_removes_passage_when_overall_similarity_meets_threshold(spark):
    # Synthetic cases: (passage length, edit positions, words deleted per edit, words inserted per edit).
    similar_cases = [
        (60, [29], 2, 2),
        (80, [39], 2, 2),
        (100, [49], 2, 2),
        (202, [49, 100, 151], 2, 2),
        (70, [33], 3, 3),
        (200, [48, 99, 150], 3, 3),
        (90, [45], 0, 3),
        (90, [45], 3, 0),
        (58, [28], 2, 2),
    ]
    dissimilar_cases = [(57, [28], 2, 2), (60, [29], 3, 3), (100, [32, 65], 3, 3)]
    rows, expected = [], {}
    for n, (length, positions, n_deleted, n_inserted) in enumerate(
        similar_cases + dissimilar_cases
    ):
        passage = corpus.generate_text(length, ("whole", n)).split()
        edited = list(passage)
        for position in reversed(positions):
            edited[position : position + n_deleted] = [
                f"edit{position + k}" for k in range(n_inserted)
            ]
        for doc_id, words in ((n, passage), (100 + n, edited)):
            padding = corpus.generate_text(
                30, ("before", doc_id)
            ), corpus.generate_text(30, ("after", doc_id))
            rows.append((doc_id, f" {' '.join(words)} ".join(padding)))
        target_shingles = set(extract_ngrams(edited, 5))
        source_shingles = set(extract_ngrams(passage, 5))
        if (
            similarity := len(target_shingles & source_shingles)
            / len(target_shingles | source_shingles)
        ) >= 0.8:
            expected[100 + n] = (30, 30 + len(edited), [n]), similarity
    actual = remove_repeated_passages(corpus.create_documents_df(spark, rows)).collect()
    spans_by_doc = {
        row.doc_id: row.removed_spans for row in actual if row.removed_spans
    }
    assert (
        len(expected) == len(similar_cases) and spans_by_doc.keys() == expected.keys()
    )
    for doc_id, (expected_span, similarity) in expected.items():
        assert [
            (span.start, span.end, span.source_ids) for span in spans_by_doc[doc_id]
        ] == [expected_span]
        assert spans_by_doc[doc_id][0].similarity >= similarity


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def compute_shingles(words: list[str]) -> np.ndarray:
    return PassageRule().shingles(" ".join(words).encode()).astype(np.uint32)


def test_verification_skips_sorting_when_shingles_are_unique(monkeypatch):
    sort_calls = record_calls(monkeypatch, passages, "_compare")
    # Synthetic text and a copy with every 45th word substituted.
    words = [f"w{n}" for n in range(400)]
    edited = [f"edit{n}" if n % 45 == 44 else word for n, word in enumerate(words)]
    actual = PassageRule().passages(compute_shingles(edited), compute_shingles(words))
    assert actual == [(0, 400, 41 / 51), (0, 400, 356 / 436)]
    assert not sort_calls


def test_comparison_count_is_bounded_for_repetitive_text(monkeypatch):
    jaccard_calls = record_calls(monkeypatch, passages, "_jaccard")
    # Synthetic repetitive texts sharing 25 of 30 shingles. Few candidates meet the similarity threshold.
    shared_words = [f"w{n}" for n in range(29)]
    target_shingles, source_shingles = (
        compute_shingles([*shared_words, last_word] * 40)
        for last_word in ("one", "other")
    )
    assert PassageRule().passages(target_shingles, source_shingles) == [
        (9, 1199, 25 / 31)
    ]
    assert len(jaccard_calls) < 1000


def test_find_sources_skips_sorting_when_shingles_are_unique(monkeypatch):
    sort_calls = record_calls(monkeypatch, holders, "_n_distinct")
    # Each even row has new shingles; the next row has the same shingles with two swapped.
    contexts = (
        np.arange(2, 2 + 300 * 139, dtype=np.uint32).reshape(300, 139).repeat(2, axis=0)
    )
    contexts[1::2, [50, 51]] = contexts[1::2, [51, 50]]
    contexts[:, 69] = 1
    actual = holders.find_sources(np.arange(600), contexts, PassageRule())
    assert set(actual) == {(row, row - 1) for row in range(1, 600, 2)}
    assert not sort_calls


def test_handles_edge_case_rows(spark):
    passage = corpus.generate_text(50, "passage").replace("é", "e")
    long_text = corpus.generate_text(80_000, "long")
    unchanged_rows = [
        (1, f"{passage} and again {passage}"),
        (1, passage),
        (None, passage),
        (None, None),
        (3, long_text),
        *((doc_id, "copies of under fifty words") for doc_id in (8, 9)),
        (5, "la " * 30_000),
        *enumerate(corpus.EDGE_CASE_TEXTS, 100),
    ]
    changed_rows = [
        (2, f"Before\n{passage.upper()}\tafter", "Before\nafter"),
        (2, f"Before\n{passage.upper()}\tafter", "Before\nafter"),
        (4, f"new {long_text}", "new "),
        (7, f"new {long_text}", ""),
        (6, "la " * 20_000 + "end", "end"),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, unchanged_rows + changed_rows)
    )
    actual = remove_repeated_passages(docs_df).collect()
    expected = unchanged_rows + [
        (doc_id, expected_text) for doc_id, _, expected_text in changed_rows
    ]
    assert corpus.to_multiset(row[:2] for row in actual) == corpus.to_multiset(expected)
    corpus.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(corpus.create_documents_df(spark, [])).collect() == []
    )


def test_query_returns_valid_removed_spans_on_sample_data(spark, sample_dir):
    actual = queries.substring_dedup(spark, sample_dir).collect()
    assert_removed_spans_valid(corpus.read_sample_rows(sample_dir), actual)
    assert all(row.n_removed == len(get_removed_word_positions(row)) for row in actual)
