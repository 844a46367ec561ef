"""Near-duplicate detection for embeddings: connected components by label and cosine similarity.

Exact duplicates are searched once. The distinct vectors of a label are partitioned into shards of
bounded size, and each shard gets an HNSW graph. Every vector queries every shard of its label, one
shard pair per task, with a beam that is widened until a recall check against brute force passes. A
task returns only counts and a spanning forest, so a cluster of duplicates never produces one row
per pair.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.llm import arrays
from gripelens.llm.components import star_links, with_component
from gripelens.llm.hnsw import NO_NODE, Graph
from gripelens.llm.vectors import is_finite_nonzero, l2_normalise
from gripelens.operators.relational import join_lookup
from gripelens.session import get_shuffle_partitions
from gripelens.sources.scratch import pin

_LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, parent bigint"
_BEAM_ENTRIES_PER_STEP = 2**13
_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the HNSW graphs.

    A task needs ``shard_size`` squared bytes, and a label's work grows with its number of shards.
    """

    shard_size: int = 4096
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 24
    audit_queries: int = 128
    target_recall: float = 0.99


class _Shard(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Graph


def near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return vec_id, n_links, component_id and a ``kept`` flag for every input row.

    Two rows are linked if their ``label`` is equal and their cosine similarity, verified in double
    precision, is at least ``min_cosine``. n_links counts the direct links found to other rows,
    component_id is the smallest id in the connected component, and the row with that id is kept.

    Rows with a null id or label, or with a vector that is null, zero or has a null or non-finite
    element, have no links and are kept. Repeated rows are linked like any other duplicates, and
    rows that share an id are each grouped by their own vector. Short vectors are zero-padded.
    """
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite_nonzero("embedding")
    )
    input_df = vectors_df.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    valid_df = input_df.filter(is_valid)
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = pin(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    links_df = pin(
        _search_all_shards(_build_graphs(distinct_df, settings), min_cosine, settings)
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = with_component(
        distinct_df, links_df.filter("parent != node").select("node", "parent")
    )
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    nodes_df = join_lookup(nodes_df, link_counts_df, ["node"], "left")
    nodes_df = join_lookup(nodes_df, component_ids_df, ["component"], "left")

    clustered_df = join_lookup(
        valid_df, nodes_df, ["label", "embedding"], "left"
    ).selectExpr(
        "vec_id", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    invalid_df = input_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return clustered_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _build_graphs(distinct_df: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build each shard's graph and return every vector's shard, position and per-layer neighbours."""
    sizes_df = distinct_df.groupBy("label").agg(
        F.count("*").alias("n"), F.min("node").alias("scope")
    )
    sizes_df = sizes_df.filter("n > 1").withColumn(
        "n_shards", F.ceil(F.col("n") / settings.shard_size)
    )
    sharded_df = join_lookup(distinct_df, sizes_df, ["label"], "inner").selectExpr(
        "scope",
        "n_shards",
        "pmod(xxhash64(embedding), n_shards) AS shard",
        "xxhash64(embedding) AS place",
        "node",
        "copies",
        "embedding",
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        graph = Graph.build(
            l2_normalise(shard["embedding"]), settings.degree, settings.build_beam
        )
        node_indices = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        links = np.vstack(graph.layers)[np.argsort(node_indices, kind="stable")]
        offsets = arrays.lengths_to_offsets(np.bincount(node_indices) * links.shape[1])
        indexed = shard.drop_columns("place").append_column(
            "place", [np.arange(len(shard))]
        )
        return indexed.append_column("links", arrays.list_array(links.ravel(), offsets))

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in sharded_df.drop("place").dtypes
    ]
    schema = ", ".join([*passthrough_fields, "place bigint", "links array<int>"])
    return _repartition_and_group(sharded_df, "scope", "shard").applyInArrow(
        build_shard_graph, schema
    )


def _search_all_shards(
    graphs_df: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return each linked node's link count and spanning-forest parent for every shard pair."""

    def deserialise_shard(rows: pa.Table, vectors: np.ndarray) -> _Shard:
        links, offsets = arrays.flatten_lists(rows["links"])
        links, offsets = links.reshape(-1, 2 * settings.degree), offsets // (
            2 * settings.degree
        )
        n_layers = np.diff(offsets)
        layers = [
            links[offsets[:-1][n_layers > level] + level]
            for level in range(n_layers[0])
        ]
        graph = Graph(vectors.astype(np.float32), layers)
        return _Shard(
            rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors, graph
        )

    def search_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shard", "ascending"), ("place", "ascending")])
        vectors = l2_normalise(rows["embedding"])
        bounds = pairwise(arrays.run_offsets(rows["shard"].to_numpy()))
        shards = [
            deserialise_shard(rows[start:end], vectors[start:end])
            for start, end in bounds
        ]
        _, low, high = key
        if len(shards) == 1 and low != high:  # The other shard is empty.
            return pa.table(
                dict.fromkeys(("node", "n_links", "parent"), np.empty(0, np.int64))
            )
        return _summarise_links(
            shards[0],
            shards[-1],
            _find_links(shards[0], shards[-1], min_cosine, settings),
        )

    exploded_df = graphs_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    pair_columns = {
        "low": F.least("shard", "other"),
        "high": F.greatest("shard", "other"),
    }
    pairs_df = exploded_df.withColumns(pair_columns).drop("other", "n_shards")
    return _repartition_and_group(pairs_df, "scope", "low", "high").applyInArrow(
        search_pair, _LINK_SUMMARY_SCHEMA
    )


def _repartition_and_group(df: DataFrame, *key: str):
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key).groupBy(*key)


def _find_links(
    a: _Shard, b: _Shard, min_cosine: float, settings: GraphSettings
) -> np.ndarray:
    """Return the boolean link matrix of ``a`` and ``b``. A match in either direction is a link."""

    def search_shard(query_shard: _Shard, shard: _Shard) -> np.ndarray:
        n_queries = len(query_shard.nodes)
        hints = (
            np.arange(n_queries)
            if query_shard is shard
            else np.full(n_queries, NO_NODE)
        )
        beam = tune_beam_width(
            shard.graph, shard.vectors, query_shard.vectors, min_cosine, settings
        )
        return _search_and_verify(
            shard.graph, shard.vectors, query_shard.vectors, hints, beam, min_cosine
        )

    links = search_shard(a, b)
    if a is b:
        np.fill_diagonal(links, False)
    return links | (links if a is b else search_shard(b, a)).T


def tune_beam_width(
    graph: Graph,
    vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    settings: GraphSettings,
) -> int:
    """Double the beam width until a sample reaches the target recall or the beam spans the shard.

    Recall is measured against brute force. Most real queries have no link and would pass with any
    beam, so the sample also includes shard vectors perturbed almost to the similarity threshold.
    """
    rng = np.random.default_rng(len(vectors))
    originals = vectors[rng.permutation(len(vectors))[: settings.audit_queries]]
    noise = rng.standard_normal(originals.shape)
    noise *= (
        0.9 * np.sqrt(1 - min_cosine**2) / np.linalg.norm(noise, axis=1, keepdims=True)
    )
    perturbed = (originals + noise) / np.linalg.norm(
        originals + noise, axis=1, keepdims=True
    )
    sample = np.vstack([queries[-settings.audit_queries :], perturbed])
    expected = sample @ vectors.T >= min_cosine
    sample = sample[expected.any(axis=1)]
    expected = expected[expected.any(axis=1)]
    beam = settings.first_beam
    while len(sample) and beam < len(vectors):
        found = _search_and_verify(
            graph, vectors, sample, np.full(len(sample), NO_NODE), beam, min_cosine
        )
        if (
            np.mean((found & expected).sum(axis=1) / expected.sum(axis=1))
            >= settings.target_recall
        ):
            break
        beam *= 2
    return beam


def _search_and_verify(
    graph: Graph,
    vectors: np.ndarray,
    queries: np.ndarray,
    hints: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Search the graph and return a boolean query-by-vector matrix of verified matches."""
    links = np.zeros((len(queries), len(vectors)), bool)
    # Allow twice the link distance: a search may have to traverse such nodes to reach a match.
    relaxed_cosine = 1 - 4 * (1 - min_cosine) - 1e-5
    batch_size = max(1, _BEAM_ENTRIES_PER_STEP // beam)
    for start in range(0, len(queries), batch_size):
        batch_slice = slice(start, start + batch_size)
        batch = queries[batch_slice]
        batch_links = links[batch_slice]
        if beam >= len(vectors):
            batch_links[:] = batch @ vectors.T >= min_cosine
            continue
        nodes = graph.search(batch, beam, hints[batch_slice])
        cosines = np.where(
            nodes == NO_NODE, -np.inf, (vectors[nodes] @ batch[..., None])[..., 0]
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        batch_links[rows, nodes[rows, columns]] = True
        dense_rows = np.flatnonzero((cosines >= relaxed_cosine).sum(axis=1) >= beam / 4)
        if len(dense_rows):
            cluster = graph.surroundings(
                batch[dense_rows], nodes[dense_rows], relaxed_cosine
            )
            batch_links[np.ix_(dense_rows, cluster)] |= (
                batch[dense_rows] @ vectors[cluster].T >= min_cosine
            )
    return links


def _summarise_links(a: _Shard, b: _Shard, links: np.ndarray) -> pa.Table:
    """Reduce a link matrix to a link count and a parent for each linked node."""
    counts_a = np.zeros(len(a.nodes), np.int64)
    counts_b = np.zeros(len(b.nodes), np.int64)
    children = parents = np.empty(0, np.int64)
    linked_rows = np.flatnonzero(links.any(axis=1))
    for batch in np.array_split(linked_rows, len(linked_rows) // _ROWS_PER_STEP + 1):
        counts_a[batch] = links[batch] @ b.copies
        counts_b += a.copies[batch] @ links[batch]
        rows, columns = np.nonzero(links[batch])
        children, parents = star_links(
            np.append(children, a.nodes[batch[rows]]),
            np.append(parents, b.nodes[columns]),
        )
    nodes = a.nodes if a is b else np.append(a.nodes, b.nodes)
    counts = counts_a if a is b else np.append(counts_a, counts_b)
    nodes, counts = nodes[counts > 0], counts[counts > 0]
    parent_by_node = dict(zip(children.tolist(), parents.tolist()))
    node_parents = np.array(
        [parent_by_node.get(node, node) for node in nodes.tolist()], np.int64
    )
    return pa.table({"node": nodes, "n_links": counts, "parent": node_parents})
