"""Base class and shared steps for nearest neighbour searches.

A search takes rows of (example_id, label, vector) and the row counts of the labels to search. It
returns (example_id, label, nearest), where nearest is an ascending array of (sq_distance,
neighbour_id). Intermediate candidates are rows of (content, nearest).
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.operators.corpus import count_by_label
from gripelens.operators.neighbours import tiles
from gripelens.operators.neighbours.distances import DistanceFunction
from gripelens.operators.relational import join_lookup, top_k_per_group
from gripelens.session import get_shuffle_partitions
from gripelens.sources.scratch import pin

N_NEIGHBOURS = 5

# Role flags and search radius for a vector on its home page, the page it is assigned to.
HOME_PAGE_EXPRS = ("true AS is_member", "asks AS is_query", "double('inf') AS radius")

_CANDIDATES_SCHEMA = (
    "content binary, nearest array<struct<sq_distance: double, neighbour_id: bigint>>"
)


@dataclass(frozen=True)
class NeighbourSearch(ABC):
    """Finds each vector's ``k`` nearest neighbours with the same label, excluding itself.

    The size settings control partitioning and never affect an exact result. The optional
    ``distance_count`` accumulator counts the distances computed across all tiles.
    """

    measure: ClassVar[DistanceFunction]

    k: int = N_NEIGHBOURS
    page_size: int = 512
    queries_per_tile: int = 3072
    distance_count: Accumulator | None = None

    def __post_init__(self):
        if self.page_size <= self.k:
            raise ValueError("a page must hold a vector and all of its neighbours")

    def find(
        self,
        vectors_df: DataFrame,
        sizes: Mapping,
        query_ids_df: DataFrame | None = None,
    ) -> DataFrame:
        """Find the neighbours of all vectors, or of the example_id values in ``query_ids_df``."""
        arrays_df = self._as_arrays(vectors_df.filter(F.col("label").isin(list(sizes))))
        queries_df = arrays_df.select("example_id", "label", "content")
        # Only the first k + 1 duplicates of a vector can be neighbours, and one query covers all.
        deduped_df = top_k_per_group(
            arrays_df, ["content"], ["example_id"], self.k + 1, "copy_no"
        )
        is_query_expr = "copy_no = 1"
        if query_ids_df is not None:
            queries_df = queries_df.join(query_ids_df, "example_id", "left_semi")
            query_hashes_df = queries_df.selectExpr(
                "content", "true AS is_wanted"
            ).distinct()
            deduped_df = deduped_df.join(query_hashes_df, "content", "left")
            is_query_expr += " AND is_wanted IS NOT NULL"
        deduped_df = pin(
            deduped_df.selectExpr(*arrays_df.columns, f"{is_query_expr} AS asks")
        )
        candidates_df = self._candidates(deduped_df, count_by_label(deduped_df))
        exclude_self_expr = "filter(nearest, found -> found.neighbour_id != example_id)"
        return join_lookup(
            queries_df, self._closest(candidates_df), ["content"], "left"
        ).selectExpr(
            "example_id", "label", f"slice({exclude_self_expr}, 1, {self.k}) AS nearest"
        )

    @abstractmethod
    def _as_arrays(self, vectors_df: DataFrame) -> DataFrame:
        """Select example_id, label, the arrays that ``measure`` reads and their content hash."""

    @abstractmethod
    def _candidates(self, deduped_df: DataFrame, sizes: Mapping) -> DataFrame:
        """Find candidates for every vector with ``asks`` set, given each label's row count."""

    def _compare(self, assignments_df: DataFrame) -> DataFrame:
        """Find each query's candidates per tile, keeping k + 1 because a query matches itself."""
        n_nearest = self.k + 1
        distance_fn = type(self).measure
        accumulator = self.distance_count

        def search_tile(tile: pa.Table) -> pa.Table:
            candidates, n_distances = tiles.find_nearest_members(
                tile, n_nearest, distance_fn
            )
            if accumulator:
                accumulator.add(n_distances)
            return candidates

        return tiles.group_by_tile(assignments_df).applyInArrow(
            search_tile, _CANDIDATES_SCHEMA
        )

    def _radii(self, candidates_df: DataFrame, paged_df: DataFrame) -> DataFrame:
        """Return each query's example_id and an upper bound on its neighbours' squared distance."""
        radius_expr = (
            f"coalesce(get(nearest, {self.k}).sq_distance, double('inf')) AS radius"
        )
        return (
            paged_df.filter("asks")
            .join(candidates_df, "content")
            .selectExpr("example_id", radius_expr)
        )

    def _compare_visits(self, probes_df: DataFrame, paged_df: DataFrame) -> DataFrame:
        """Compare each probe (label, page, example_id, radius) with its target page's vectors."""
        key_cols = ["label", "page", "example_id"]
        queries_df = probes_df.groupBy(*key_cols).agg(F.min("radius").alias("radius"))
        queries_df = pin(queries_df).selectExpr(
            "*", "false AS is_member", "true AS is_query"
        )
        assignments_df = queries_df.union(
            paged_df.selectExpr(*key_cols, "0D", "true", "false")
        )
        # Allow as many queries as members per tile, to avoid replicating a page for a few queries.
        assignments_df = tiles.split_oversized_pages(
            assignments_df, 2 * self.page_size, self.page_size
        )
        return self._compare(
            assignments_df.join(paged_df.drop("label", "page"), "example_id")
        )

    def _closest(self, candidates_df: DataFrame) -> DataFrame:
        """Merge and deduplicate each query's candidate lists, keeping the k + 1 nearest.

        A pair has the same distance in every list, so duplicates are adjacent after sorting.
        """
        is_first_expr = "n = 0 OR found.neighbour_id != nearest[n - 1].neighbour_id"
        deduped_expr = f"filter(nearest, (found, n) -> {is_first_expr})"
        return (
            candidates_df.repartition(
                get_shuffle_partitions(candidates_df.sparkSession), "content"
            )
            .groupBy("content")
            .agg(F.expr("sort_array(flatten(collect_list(nearest))) AS nearest"))
            .selectExpr("content", f"slice({deduped_expr}, 1, {self.k + 1}) AS nearest")
        )


def content(columns: str) -> str:
    """Return SQL for a 128-bit content hash that identifies duplicate vectors within a label."""
    hash_exprs = (f"xxhash64(label, {columns})", f"xxhash64({columns}, label)")
    hex_expr = " || ".join(
        f"lpad(hex({hash_expr}), 16, '0')" for hash_expr in hash_exprs
    )
    return f"unhex({hex_expr}) AS content"


def explode_neighbours(neighbours_df: DataFrame) -> DataFrame:
    """Explode a search result into (example_id, position, label, neighbour_id, sq_distance)."""
    return neighbours_df.selectExpr(
        "*", "posexplode(nearest) AS (place, found)"
    ).selectExpr(
        "example_id",
        "place + 1 AS position",
        "label",
        "found.neighbour_id",
        "found.sq_distance",
    )
