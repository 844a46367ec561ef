"""Tiles, the unit of work of the neighbour search.

A tile is a bounded group of vectors processed in one task. Vectors act as queries, members
(candidate neighbours) or both, and the task emits only the ``k`` nearest members of each query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gripelens.operators.neighbours.distances import (
    DistanceFunction,
    positions_within_runs,
)
from gripelens.operators.relational import join_lookup
from gripelens.session import get_shuffle_partitions


def group_by_tile(rows: DataFrame) -> GroupedData:
    """Group rows by label, page and part, assigning each label's tiles to tasks round-robin.

    Tiles are few and expensive, so hash partitioning would give some tasks several and others none.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partition_id = F.expr(
        f"int(pmod(hash(label) + bigint(page) + part, {num_partitions}))"
    )
    partitioned = rows.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("label", "page", "part", "task")


def split_oversized_pages(
    assignments: DataFrame, max_members: int, max_queries: int
) -> DataFrame:
    """Add a part column that splits pages with too many members or queries into a grid of tiles.

    ``assignments`` has label, page, example_id, is_member and is_query. It is read twice.
    """
    page_key = ["label", "page"]
    grid_sizes = assignments.groupBy(*page_key).agg(
        F.ceil(F.count_if("is_member") / max_members).alias("n_rows"),
        F.ceil(F.count_if("is_query") / max_queries).alias("n_columns"),
    )
    with_grid = join_lookup(
        assignments,
        grid_sizes.filter("n_rows > 0 AND n_columns > 0"),
        page_key,
        "inner",
    )
    return explode_to_tiles(with_grid)


def explode_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replace n_rows and n_columns with part, placing each query-member pair in exactly one tile."""
    member_parts = "sequence(row * n_columns, (row + 1) * n_columns - 1)"
    query_parts = "sequence(column, n_rows * n_columns - 1, n_columns)"
    parts = f"array_union(IF(is_member, {member_parts}, array()), IF(is_query, {query_parts}, array()))"
    return (
        assignments.withColumn("row", F.expr("pmod(xxhash64(example_id), n_rows)"))
        .withColumn("column", F.expr("pmod(xxhash64(example_id), n_columns)"))
        .withColumn("part", F.explode(F.expr(parts)))
        .withColumn("is_member", F.expr("is_member AND part div n_columns = row"))
        .withColumn("is_query", F.expr("is_query AND part % n_columns = column"))
        .drop("n_rows", "n_columns", "row", "column")
    )


def find_nearest_members(
    tile: pa.Table, k: int, distance_fn: DistanceFunction
) -> tuple[pa.Table, int]:
    """Return each query's content and ``k`` nearest members, sorted by (sq_distance, neighbour_id).

    Also returns the number of distances computed.
    """
    tile = tile.sort_by("example_id")
    members = np.flatnonzero(tile["is_member"].to_numpy())
    queries = np.flatnonzero(tile["is_query"].to_numpy())
    results = [(queries[:0], members[:0], np.empty(0))]
    n_distances = 0
    if len(members) and len(queries):
        for query, member, distance in distance_fn(
            tile, queries, members, min(k, len(members))
        ):
            order = np.lexsort((member, distance, query))
            top_k = order[positions_within_runs(query[order]) < k]
            results.append((query[top_k], member[top_k], distance[top_k]))
            n_distances += len(distance)
    query, member, distance = map(np.concatenate, zip(*results))
    nearest = pa.StructArray.from_arrays(
        [distance, tile["example_id"].to_numpy()[member]],
        ["sq_distance", "neighbour_id"],
    )
    offsets = np.append(np.searchsorted(query, queries), len(query)).astype(np.int32)
    neighbour_lists = pa.ListArray.from_arrays(offsets, nearest)
    return (
        pa.table(
            {"content": tile["content"].take(queries), "nearest": neighbour_lists}
        ),
        n_distances,
    )
