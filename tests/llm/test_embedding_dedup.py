"""Tests for HNSW embedding deduplication, using all-pairs comparison as the reference."""

import numpy as np
import pytest

from gripelens.llm import queries
from gripelens.llm.embedding_dedup import (
    GraphSettings,
    tune_beam_width,
    near_duplicate_vectors,
)
from gripelens.llm.hnsw import NO_NODE, Graph
from tests.llm import corpus, embeddings, graphs


def generate_unit_vectors(n_vectors: int, dimensions: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).standard_normal((n_vectors, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shard_size", [4096, 400])
def test_pairs_chains_duplicates_and_large_cluster_match_brute_force(spark, shard_size):
    vectors = generate_unit_vectors(2400, 48, 13)
    vectors[:800] = vectors[0] + 0.14 * vectors[:800]
    vectors[800:1000] = vectors[1000:1200] + 0.2 * vectors[800:1000]
    angles = np.arange(30)[:, None] * 0.09
    vectors[1200:1230] = np.cos(angles) * vectors[1200] + np.sin(angles) * vectors[1201]
    vectors[1300:1340] = vectors[[5, 6, 900, 1500] * 10]
    labels = np.arange(2400) % 5 // 4
    adjacency = (embeddings.compute_cosine_similarities(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = graphs.find_connected_components(
        range(2400), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(2400)
    ]

    vectors_df = embeddings.create_embeddings_df(
        spark, list(zip(range(2400), vectors.tolist(), labels.tolist()))
    )
    actual = near_duplicate_vectors(
        vectors_df, settings=GraphSettings(shard_size=shard_size)
    ).collect()
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("shard_size", [4096, 1])
def test_handles_edge_case_rows(spark, shard_size):
    isolated = [
        (n, vector, 1)
        for n, vector in enumerate(embeddings.DEGENERATE_VECTORS * 2, 100)
    ]
    isolated += [
        (1, [1.0], None),
        (2, [1.0], None),
        (3, [1.0], 2),
        (None, [1.0], 1),
        (4, [-1.0], 1),
    ]
    connected = [
        (7, [1.0], 1),
        (7, [1.0], 1),
        (8, [1e300, 0.0], 1),
        (9, [1e-300, -0.0, 1e-302], 1),
    ]
    vectors_df = corpus.with_conflicting_columns(
        embeddings.create_embeddings_df(spark, isolated + connected)
    )
    actual = near_duplicate_vectors(
        vectors_df, settings=GraphSettings(shard_size=shard_size)
    ).collect()
    expected = [(n, 0, n, True) for n, _, _ in isolated] + [
        (n, 3, 7, n == 7) for n, _, _ in connected
    ]
    assert corpus.to_multiset(actual) == corpus.to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(embeddings.create_embeddings_df(spark, [])).collect()
        == []
    )


def test_hnsw_builds_layers_and_finds_nearest_neighbours():
    vectors = generate_unit_vectors(3000, 16, 14)
    query_vectors = generate_unit_vectors(200, 16, 15)
    graph = Graph.build(vectors, degree=8, beam=32)
    neighbours = graph.search(query_vectors, 48, np.full(200, NO_NODE))
    assert list(map(len, graph.layers)) == [3000, 375, 46, 5]
    assert (
        np.mean(neighbours[:, 0] == (query_vectors @ vectors.T).argmax(axis=1)) >= 0.95
    )


def test_tuning_increases_insufficient_beam_width():
    vectors = generate_unit_vectors(3000, 64, 16)
    graph = Graph.build(vectors, degree=16, beam=48)
    beam_width = tune_beam_width(
        graph,
        vectors,
        generate_unit_vectors(50, 64, 17),
        0.98,
        GraphSettings(first_beam=1),
    )
    assert 4 <= beam_width <= 256


def test_query_schema_and_row_count_on_sample_data(spark, tiny_dir):
    result_df = queries.embedding_dedup(spark, tiny_dir)
    assert result_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        result_df.count()
        == spark.read.parquet(f"{tiny_dir}/embeddings.parquet").count()
    )
