"""Tests for nearest-neighbour search and oversampling, using brute force as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gripelens.operators.neighbours import dense
from gripelens.operators.neighbours.dense import DenseSearch
from gripelens.operators.neighbours.sparse import ApproximateSearch, ExactSearch
from gripelens.operators.oversampling import (
    oversample_sparse,
    generate_synthetic_dense_rows,
)
from tests.compare import assert_same_rows
from tests.tables import read_rows

# Low limits split the test classes into many pages, simulating very large classes.
LARGE_SCALE_LIMITS = {"page_size": 8, "queries_per_tile": 6}

parametrize_size_limits = pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_LIMITS], ids=["small", "large"]
)


def brute_force_knn(
    rows: list[tuple], decimals: int | None = None
) -> dict[int, list[tuple]]:
    """Map each id to its five nearest same-label neighbours as (sq_distance, id) pairs.

    ``rows`` contains (id, label, dense vector) tuples.
    """
    neighbours_by_id = {}
    for query_id, label, vector in rows:
        candidates = [
            (other_id, v)
            for other_id, other_label, v in rows
            if other_label == label and other_id != query_id
        ]
        distances = [
            (float((np.subtract(v, vector) ** 2).sum()), other_id)
            for other_id, v in candidates
        ]
        rounded = [
            (round(d, decimals) if decimals else d, other_id)
            for d, other_id in distances
        ]
        neighbours_by_id[query_id] = sorted(rounded)[:5]
    return neighbours_by_id


def make_sparse_rows() -> list[tuple]:
    """Build normalised vectors covering duplicates, zero and orthogonal vectors, and tiny classes."""
    rng = np.random.default_rng(1)
    term_probabilities = 0.5 / np.arange(1, 61)
    labels = ["a"] * 150 + ["b"] * 60 + ["three"] * 3 + ["one"]
    vectors = [
        (rng.random(60) < term_probabilities) * rng.integers(1, 3, 60) for _ in labels
    ]
    vectors[:50] = [vectors[0] + 1] * 50
    labels += ["strangers"] * 20
    vectors += list(np.eye(60)[:20])
    ids = rng.permutation(len(labels)).tolist()
    return [
        (i, label, v / (np.linalg.norm(v) or 1))
        for i, label, v in zip(ids, labels, vectors)
    ]


def create_sparse_vectors_df(spark, rows):
    sparse_rows = [
        (i, label, {f"t{n}": float(x) for n, x in enumerate(v) if x})
        for i, label, v in rows
    ]
    return spark.createDataFrame(
        sparse_rows, "example_id bigint, label string, vector map<string,double>"
    )


@parametrize_size_limits
def test_exact_sparse_search(spark, limits):
    rows = make_sparse_rows()
    neighbours_df = ExactSearch(**limits).find(
        create_sparse_vectors_df(spark, rows), Counter(row[1] for row in rows)
    )
    assert_same_rows(neighbours_df.drop("label"), brute_force_knn(rows, 9).items())


def test_exact_search_handles_vectors_too_long_for_one_tile(spark, monkeypatch):
    monkeypatch.setattr(
        "gripelens.operators.neighbours.distances._MAX_DENSE_CELLS", 200
    )
    monkeypatch.setattr("gripelens.operators.neighbours.distances._CELLS_AT_ONCE", 16)
    rows = make_sparse_rows()
    neighbours_df = ExactSearch().find(
        create_sparse_vectors_df(spark, rows), Counter(row[1] for row in rows)
    )
    assert_same_rows(neighbours_df.drop("label"), brute_force_knn(rows, 9).items())


@parametrize_size_limits
def test_approximate_search_returns_k_neighbours_with_exact_distances(spark, limits):
    rows = make_sparse_rows()
    examples_by_id = {query_id: (label, vector) for query_id, label, vector in rows}
    class_sizes = Counter(label for _, label, _ in rows)
    results = (
        ApproximateSearch(**limits)
        .find(create_sparse_vectors_df(spark, rows), class_sizes)
        .collect()
    )
    assert len(results) == len(rows)
    for query_id, label, neighbours in results:
        assert neighbours == sorted(neighbours)
        assert len(
            {neighbour_id for _, neighbour_id in neighbours} - {query_id}
        ) == min(5, class_sizes[label] - 1)
        for distance, neighbour_id in neighbours:
            assert examples_by_id[neighbour_id][0] == label
            expected_distance = (
                (examples_by_id[neighbour_id][1] - examples_by_id[query_id][1]) ** 2
            ).sum()
            assert distance == pytest.approx(expected_distance, abs=1e-9)


def test_dense_search_prunes_cells_outside_query_radius():
    centroids = 10 * np.eye(4)
    extents = np.array([1, 1, 14, 1.0])
    queries = {
        "values": [[9, 1, 0, 0.0]] * 3,
        "page": [0] * 3,
        "radius": [1.0, 49.0, np.inf],
    }
    query_indices, cell_indices = dense._find_candidate_cells(
        pa.record_batch(queries), centroids, extents
    )
    assert list(zip(query_indices, cell_indices)) == [(1, 2), (2, 1), (2, 2), (2, 3)]


@parametrize_size_limits
def test_exact_dense_search(spark, limits):
    rng = np.random.default_rng(2)
    grid_points = rng.integers(0, 4, (120, 3)).astype(float)
    distant_points = 1e7 + rng.random((80, 3))
    rows = [
        (n, n % 2, vector.tolist())
        for n, vector in enumerate([*grid_points, *distant_points])
    ]
    rows.append((999, 7, [0.0, 0.0, 0.0]))
    vectors_df = spark.createDataFrame(
        rows, "example_id bigint, label int, vector array<double>"
    )
    query_ids_df = vectors_df.filter("example_id >= 30").select("example_id")
    neighbours_df = DenseSearch(**limits).find(
        vectors_df, {0: 100, 1: 100, 7: 1}, query_ids_df
    )
    expected = [
        (query_id, neighbours)
        for query_id, neighbours in brute_force_knn(rows).items()
        if query_id >= 30
    ]
    assert_same_rows(neighbours_df.drop("label"), expected)


def test_oversampling_is_uniform_and_independent_of_input_order(spark):
    rows = [(n, "few" if n < 6 else "many", np.eye(8)[n % 8]) for n in range(3006)]
    vectors_df = create_sparse_vectors_df(spark, rows)
    class_sizes = {"few": 6, "many": 3000}
    samples = (
        oversample_sparse(vectors_df.coalesce(1), class_sizes)
        .filter("synthetic")
        .collect()
    )
    reversed_input_samples = (
        oversample_sparse(create_sparse_vectors_df(spark, rows[::-1]), class_sizes)
        .filter("synthetic")
        .collect()
    )
    assert_same_rows(samples, reversed_input_samples)
    pair_counts = Counter((row.base_id, row.neighbour_id) for row in samples)
    assert len(pair_counts) == 30 and all(
        60 < count < 140 for count in pair_counts.values()
    )
    assert all(
        230 < count < 370
        for count in np.histogram([row.u for row in samples], 10, (0, 1))[0]
    )


def test_balanced_classes_produce_no_synthetic_rows(spark):
    rows = [(1, 0, [0.0]), (2, 1, [1.0])]
    vectors_df = spark.createDataFrame(
        rows, "example_id bigint, label int, vector array<double>"
    )
    assert generate_synthetic_dense_rows(vectors_df).collect() == []


def make_shared_term_rows(n_rows: int) -> list[tuple]:
    """Build unit vectors for a single class, all containing the same six terms."""
    vectors = np.random.default_rng(6).random((n_rows, 6))
    return [
        (n, "a", vector / np.linalg.norm(vector)) for n, vector in enumerate(vectors)
    ]


def test_common_terms_do_not_cause_all_pairs_comparison(spark):
    rows = make_shared_term_rows(300)
    n_distances = spark.sparkContext.accumulator(0)
    neighbours_df = ExactSearch(distance_count=n_distances).find(
        create_sparse_vectors_df(spark, rows), {"a": 300}
    )
    assert_same_rows(neighbours_df.drop("label"), brute_force_knn(rows, 9).items())
    assert n_distances.value < 15 * len(rows)


@pytest.fixture
def seat_counts(monkeypatch) -> list[int]:
    """Record the number of vector-to-tile assignments in each search step."""
    counts = []
    original_compare = ExactSearch._compare

    def compare_spy(search, assignments_df):
        counts.append(assignments_df.count())
        return original_compare(search, assignments_df)

    monkeypatch.setattr(
        "gripelens.operators.neighbours.search.NeighbourSearch._compare", compare_spy
    )
    return counts


def test_oversampling_multi_page_class_uses_one_comparison_pass(spark, seat_counts):
    rows = [
        (n, "few" if n < 40 else "many", vector)
        for n, _, vector in make_shared_term_rows(100)
    ]
    vectors_df = create_sparse_vectors_df(spark, rows)
    class_sizes = {"few": 40, "many": 60}
    paged_df = oversample_sparse(
        vectors_df, class_sizes, ExactSearch(**LARGE_SCALE_LIMITS)
    )
    assert len(seat_counts) == 1
    assert_same_rows(paged_df, oversample_sparse(vectors_df, class_sizes))


def test_approximate_search_shuffle_scales_linearly_with_class_size(spark, seat_counts):
    for n_rows in (400, 1600):
        ApproximateSearch(page_size=8).find(
            create_sparse_vectors_df(spark, make_shared_term_rows(n_rows)),
            {"a": n_rows},
        )
    assert seat_counts == [8 * 400, 8 * 1600]


def test_candidate_lists_are_merged_without_explode(spark, capsys):
    candidate_lists = [
        (b"q", [(0.5, 2), (1.0, 4)]),
        (b"q", [(0.5, 1), (0.5, 2), (1.0, 3)]),
    ]
    schema = "content binary, nearest array<struct<sq_distance: double, neighbour_id: bigint>>"
    merged_df = ApproximateSearch(k=2)._closest(
        spark.createDataFrame(candidate_lists, schema)
    )
    merged_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert merged_df.first().nearest == [(0.5, 1), (0.5, 2), (1.0, 3)]
