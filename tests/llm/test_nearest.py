"""Tests for multiprobe LSH nearest-neighbour search, using brute force as the reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gripelens.llm import queries
from gripelens.llm.multiprobe import HashTables
from gripelens.llm.nearest import SearchSettings, nearest_neighbours
from tests.llm import corpus, embeddings


def check_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range
) -> float:
    """Validate ranks and scores, then return recall@5."""
    scores = embeddings.compute_cosine_similarities(vectors)
    np.fill_diagonal(scores, -np.inf)
    results = sorted(results)
    assert [row[:2] for row in results] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        abs(row.score - scores[row.query_id, row.vec_id]) < 1e-12 for row in results
    )
    fifth_best_scores = np.sort(scores, axis=1)[:, -5]
    return np.mean(
        [row.score >= fifth_best_scores[row.query_id] - 1e-12 for row in results]
    )


@pytest.mark.parametrize("tile_rows", [16_384, 150])
def test_recall_holds_beyond_tuning_sample_on_skewed_data(spark, tile_rows):
    vectors = np.random.default_rng(10).standard_normal((3000, 32))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors_df = embeddings.create_embeddings_df(
        spark, list(enumerate(vectors.tolist()))
    )
    settings = SearchSettings(audit_queries=100, tile_rows=tile_rows, max_probes=256)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, settings
    ).collect()
    assert check_and_compute_recall(actual, vectors, range(0, 3000, 5)) >= 0.9


def test_outlier_query_among_dense_clusters_returns_k_neighbours(spark):
    rng = np.random.default_rng(11)
    vectors = np.repeat(rng.standard_normal((3, 32)), 400, axis=0)
    vectors += 0.001 * rng.standard_normal(vectors.shape)
    vectors[0] = -vectors.sum(axis=0)
    vectors_df = embeddings.create_embeddings_df(
        spark, list(enumerate(vectors.tolist()))
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0")
    ).collect()
    assert check_and_compute_recall(actual, vectors, range(0, 1200, 10)) >= 0.9


def test_handles_ties_duplicates_and_edge_case_rows(spark):
    rows = [(n, [3.0, 4.0]) for n in range(10, 40)]
    rows += [
        (10, [3.0, 4.0]),
        (None, [3.0, 4.0]),
        (50, [1e300]),
        (51, [1e-300, 0.0, 0.0]),
    ]
    rows += enumerate(embeddings.DEGENERATE_VECTORS)
    vectors_df = corpus.with_conflicting_columns(
        embeddings.create_embeddings_df(spark, rows)
    )
    queries_df = vectors_df.filter(
        "vec_id < 11 OR vec_id IN (39, 50) OR vec_id IS NULL"
    )
    actual = sorted(nearest_neighbours(vectors_df, queries_df, 2).collect())
    expected = [
        (10, 1, 11),
        (10, 2, 12),
        (39, 1, 10),
        (39, 2, 11),
        (50, 1, 51),
        (50, 2, 10),
    ]
    assert [row[:3] for row in actual] == expected
    assert [row.score for row in actual] == pytest.approx([1, 1, 1, 1, 1, 0.6])


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors_df = embeddings.create_embeddings_df(
        spark, [(n, [1.0, n]) for n in range(size)]
    )
    assert nearest_neighbours(vectors_df, vectors_df).count() == size * (size - 1)


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(12)
    points = rng.standard_normal((4000, 16)) / 4
    tables = HashTables(16, n_tables=1, n_hashes=8, max_probes=64, seed=0)
    probes = tables.probes(points, 64)
    neighbours = points + rng.standard_normal(points.shape) / 8
    hit_rates = (probes == tables.buckets(neighbours)).mean(axis=0)
    assert (probes[:, :1] == tables.buckets(points)).all()
    assert (
        hit_rates[0]
        > hit_rates[1:4].mean()
        > hit_rates[4:16].mean()
        > hit_rates[16:].mean()
    )


def test_query_meets_recall_target_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        check_and_compute_recall(
            actual, np.array(table["embedding"].to_pylist()), range(0, len(table), 50)
        )
        >= 0.9
    )
