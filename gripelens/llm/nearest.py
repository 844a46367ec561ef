"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Every vector is indexed in a few hash tables, whose buckets are partitioned into cells. Each query is
routed only to the cells containing the buckets it probes, where candidates from all tables are
merged and ranked by exact cosine similarity. The key length and number of probes are tuned to the
cheapest values that reach the target recall on a sample of queries, measured against a brute-force
search over all rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.llm import arrays
from gripelens.llm.multiprobe import HashTables, max_useful_hashes
from gripelens.llm.vectors import is_finite_nonzero, l2_normalise
from gripelens.operators.relational import MAX_BROADCAST_KEYS, top_k_per_group
from gripelens.session import get_shuffle_partitions, run_concurrently
from gripelens.sources.frames import union_all
from gripelens.sources.scratch import pin_with_metrics

_log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_STEP = 256


@dataclass(frozen=True)
class SearchSettings:
    """Recall target and resource limits for a search. Tuning samples ``audit_queries`` queries."""

    target_recall: float = 0.96
    audit_queries: int = 256
    n_tables: int = 4
    max_probes: int = 1024
    tile_rows: int = 16_384
    seed: int = 0


class ProbePlan(NamedTuple):
    """The hash tables, the number of probes per query, and the recall on the tuning sample."""

    tables: HashTables
    n_probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``: query_id, rank, vec_id and score.

    The score is the double-precision cosine similarity, and ties go to the smaller id. A query never
    matches its own id. It gets ``k`` rows whenever that many other vectors exist: if its buckets
    have too few candidates, it is retried with shorter keys.

    Rows with a null id are ignored, as are vectors that are null, zero or have a null or non-finite
    element. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded.
    """
    size_metrics = {"n": "count(*)", "dimensions": "coalesce(max(size(vector)), 1)"}
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
    eligible = top_k_per_group(
        _prepare_vectors(vectors), ["vector"], ["vec_id"], k + 1
    ).drop("position")
    (items, item_stats), (pending, query_stats) = run_concurrently(
        vectors.sparkSession,
        lambda: pin_with_metrics(eligible, **size_metrics),
        lambda: pin_with_metrics(_prepare_vectors(queries), **size_metrics),
    )
    dimensions = max(item_stats["dimensions"], query_stats["dimensions"])
    tables, n_probes, recall = _tune_probe_plan(
        items, pending, item_stats["n"], dimensions, k, settings
    )
    _log.info(
        "%d hashes and %d probes reach recall %.3f", tables.n_hashes, n_probes, recall
    )

    results, n_pending = [], query_stats["n"]
    while True:
        neighbours, counts = pin_with_metrics(
            _search(
                items, pending, item_stats["n"], tables, n_probes, k, settings.tile_rows
            ),
            complete=f"count_if(rank = {k})",
        )
        n_pending -= counts["complete"]
        if not n_pending or not tables.n_hashes:
            return union_all([*results, neighbours]).select(
                "query_id", "rank", "vec_id", "score"
            )
        completed_ids = neighbours.filter(f"rank = {k}").select("query_id")
        results.append(neighbours.join(completed_ids, "query_id", "semi"))
        pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        tables = _build_hash_tables(dimensions, tables.n_hashes // 2, settings)
        n_probes = settings.max_probes


def _prepare_vectors(df: DataFrame) -> DataFrame:
    embeddings = df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    by_id = embeddings.filter(is_finite_nonzero("embedding")).groupBy("vec_id")
    return by_id.agg(F.max("embedding").alias("vector"))


def _build_hash_tables(
    dimensions: int, n_hashes: int, settings: SearchSettings
) -> HashTables:
    n_tables = settings.n_tables if n_hashes else 1
    return HashTables(
        dimensions, n_tables, n_hashes, settings.max_probes, settings.seed
    )


def _tune_probe_plan(
    items: DataFrame,
    queries: DataFrame,
    n_items: int,
    dimensions: int,
    k: int,
    settings: SearchSettings,
) -> ProbePlan:
    """Choose the longest keys, then the fewest probes, that reach the target recall on a sample."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.audit_queries).toArrow()
    )
    query_vectors = l2_normalise(sample["vector"], dimensions)
    ground_truth = _find_exact_neighbours(
        items, sample["vec_id"].to_numpy(), query_vectors, k
    )
    query_idx = ground_truth["asker"].to_numpy()
    neighbours = l2_normalise(ground_truth["vector"], dimensions)
    min_hits = math.ceil(settings.target_recall * len(ground_truth))
    for n_hashes in range(max_useful_hashes(n_items) if min_hits else 0, 0, -1):
        tables = _build_hash_tables(dimensions, n_hashes, settings)
        probes = tables.probes(query_vectors, settings.max_probes)[query_idx]
        hits = np.any(
            [probes == keys[:, None] for keys in tables.buckets(neighbours).T], axis=0
        )
        first_hit_ranks = np.sort(hits.argmax(axis=1)[hits.any(axis=1)])
        if len(first_hit_ranks) >= min_hits:
            n_probes = max(int(first_hit_ranks[min_hits - 1]) + 1, tables.n_tables)
            return ProbePlan(
                tables, n_probes, np.sum(first_hit_ranks < n_probes) / len(ground_truth)
            )
    return ProbePlan(_build_hash_tables(dimensions, 0, settings), 1, 1.0)


def _find_exact_neighbours(
    items: DataFrame, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> pa.Table:
    """Find the exact ``k`` nearest neighbours of a small query set in one brute-force pass."""

    def top_k_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                query_vectors @ l2_normalise(batch["vector"], query_vectors.shape[1]).T
            )
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(query_ids)), top_k.shape[1])
            item_idx = top_k.ravel()
            candidates = batch.take(item_idx).append_column(
                "asker", pa.array(query_idx)
            )
            yield candidates.append_column(
                "score", pa.array(scores[query_idx, item_idx])
            )

    candidates = items.mapInArrow(
        top_k_per_batch, f"{_schema_ddl(items)}, asker bigint, score double"
    )
    non_self_matches = candidates.filter(F.col("score") > float("-inf"))
    return top_k_per_group(
        non_self_matches, ["asker"], [F.desc("score"), "vec_id"], k
    ).toArrow()


def _search(
    items: DataFrame,
    queries: DataFrame,
    n_items: int,
    tables: HashTables,
    n_probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return the top ``k`` candidates from each query's probed buckets."""
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_cells = max(parallelism, math.ceil(2 * n_items * tables.n_tables / tile_rows))

    def index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in tables.buckets(
                l2_normalise(batch["vector"], tables.dimensions)
            ).T:
                with_cell = batch.append_column("cell", pa.array(buckets % n_cells))
                yield with_cell.append_column("bucket", pa.array(buckets))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                yield _build_probes(
                    batch.slice(start, _QUERIES_PER_STEP), tables, n_probes, n_cells
                )

    def search_tile(tile_entries: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _top_k_candidates(tile_entries, tile_queries, tables.dimensions, k)

    entries = items.mapInArrow(
        index_items, f"{_schema_ddl(items)}, cell bigint, bucket bigint"
    )
    probes = queries.mapInArrow(
        route_queries, f"{_schema_ddl(queries)}, cell bigint, buckets array<bigint>"
    )
    grouped_entries, grouped_probes = _group_by_tile(entries, probes, tile_rows)
    candidates = grouped_entries.cogroup(grouped_probes).applyInArrow(
        search_tile, _NEIGHBOUR_SCHEMA
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k_per_group(
        deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _build_probes(
    queries: pa.RecordBatch, tables: HashTables, n_probes: int, n_cells: int
) -> pa.RecordBatch:
    """Return one row per query and cell, listing the buckets to probe in that cell."""
    probes = tables.probes(l2_normalise(queries["vector"], tables.dimensions), n_probes)
    buckets = np.take_along_axis(
        probes, np.argsort(probes % n_cells, axis=1), 1
    ).ravel()
    query_idx = np.repeat(np.arange(len(queries)), probes.shape[1])
    cells = buckets % n_cells
    offsets = arrays.run_offsets(query_idx, cells)
    with_cell = queries.take(query_idx[offsets[:-1]]).append_column(
        "cell", pa.array(cells[offsets[:-1]])
    )
    return with_cell.append_column("buckets", arrays.list_array(buckets, offsets))


def _group_by_tile(entries: DataFrame, probes: DataFrame, tile_rows: int) -> tuple:
    """Group index entries and probes by tile.

    Skewed cells, with more than ``tile_rows`` rows on either side, are salted into a grid of tiles.
    """
    combined = entries.selectExpr("cell", "true AS is_entry").union(
        probes.selectExpr("cell", "false")
    )
    grids = combined.groupBy("cell").agg(
        F.ceil(F.count_if("is_entry") / tile_rows).alias("n_pages"),
        F.ceil(F.count_if(~F.col("is_entry")) / tile_rows).alias("n_blocks"),
    )
    grids, metrics = pin_with_metrics(
        grids.filter("n_pages > 1 OR n_blocks > 1"), n="count(*)"
    )
    grids = grids.hint(
        "broadcast" if metrics["n"] <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    tile_keys = ["cell", "page", "block"]

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        n_salts, n_replicas = (
            F.greatest(f"n_{name}s", F.lit(1)) for name in (salt_col, replica_col)
        )
        salted = df.join(grids, "cell", "left").select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    return salt_and_group(entries, "page", "block"), salt_and_group(
        probes, "block", "page"
    )


def _top_k_candidates(
    entries: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """For each query in a tile, return the ``k`` nearest index entries in its probed buckets."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(queries):
        entries = entries.sort_by("bucket")
        buckets = entries["bucket"].to_numpy()
        entry_ids = entries["vec_id"].to_numpy()
        item_ids, first_rows, item_idx = np.unique(
            entry_ids, return_index=True, return_inverse=True
        )
        item_vectors = l2_normalise(entries["vector"].take(first_rows), dimensions)
        probes, offsets = arrays.flatten_lists(queries["buckets"])
        starts = buckets.searchsorted(probes)
        sizes = buckets.searchsorted(probes, "right") - starts
        query_rows = zip(
            queries["vec_id"].to_pylist(), l2_normalise(queries["vector"], dimensions)
        )
        for (query_id, query_vector), (start, end) in zip(
            query_rows, pairwise(offsets)
        ):
            matches = np.sort(
                item_idx[arrays.concat_ranges(starts[start:end], sizes[start:end])]
            )
            candidates = matches[
                arrays.run_start_mask(matches) & (item_ids[matches] != query_id)
            ]
            # Unlike a BLAS product, einsum scores identical vectors equally regardless of position.
            scores = np.einsum(
                "ij,j->i", item_vectors.take(candidates, axis=0), query_vector
            )
            top_k = _top_k_indices(scores, k)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    item_ids[candidates[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores. Ties go to the lower index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
