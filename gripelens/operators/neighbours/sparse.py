"""Nearest neighbour search for TF-IDF vectors: term-to-value maps with norm 1 or 0."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gripelens.functions.literals import lookup
from gripelens.operators.neighbours import tiles
from gripelens.operators.neighbours.distances import sparse_distances
from gripelens.operators.neighbours.search import (
    HOME_PAGE_EXPRS,
    NeighbourSearch,
    content,
)
from gripelens.operators.relational import number_rows, top_k_per_group
from gripelens.sources.scratch import pin

MAX_HASH_ORDERINGS = 8

# At this many pages, a class grows them up to _PAGE_GROWTH times the page size before adding more.
_FEW_PAGES = 8
_PAGE_GROWTH = 4


@dataclass(frozen=True)
class _SparseSearch(NeighbourSearch):
    measure = sparse_distances

    def _as_arrays(self, vectors_df: DataFrame) -> DataFrame:
        terms_expr = "map_keys(vector)"
        if vectors_df.schema["vector"].dataType.keyType == StringType():
            # Hash terms to integers, which are cheaper to shuffle.
            terms_expr = f"transform({terms_expr}, term -> xxhash64(term))"
        arrays_df = vectors_df.selectExpr(
            "example_id",
            "label",
            f"{terms_expr} AS terms",
            "map_values(vector) AS values",
        )
        return arrays_df.selectExpr("*", content("terms, values"))


@dataclass(frozen=True)
class ApproximateSearch(_SparseSearch):
    """Approximate nearest neighbour search with exact distances, in O(n log n) time.

    Each class is sorted by the MinHashes of its terms and compared within pages (an LSH forest).
    Recall per ordering drops as the page count grows, so larger classes use more orderings, up to
    ``MAX_HASH_ORDERINGS``. Beyond that, the cost per vector is independent of class size.
    """

    def _candidates(self, deduped_df: DataFrame, sizes: Mapping) -> DataFrame:
        full_pages = {label: size // self.page_size for label, size in sizes.items()}
        page_counts = {
            label: max(min(n, _FEW_PAGES), n // _PAGE_GROWTH, 1)
            for label, n in full_pages.items()
        }
        # A single page holds the same vectors in every ordering, so one ordering is enough.
        ordering_counts = {
            label: 2 + 2 * math.ceil(math.log2(n)) if n > 1 else 1
            for label, n in page_counts.items()
        }
        hashes = _min_hashes(F.col("order_no"))
        n_orderings = F.least(
            lookup(ordering_counts, "label", "int"), F.lit(MAX_HASH_ORDERINGS)
        )
        hashed_df = (
            deduped_df.withColumn("n_orders", n_orderings)
            .selectExpr("*", "explode(sequence(0, n_orders - 1)) AS order_no")
            .withColumns(hashes)
            .select("label", "example_id", "order_no", *hashes)
        )
        ordered_df = number_rows(
            pin(hashed_df), ["order_no", *hashes, "example_id"], "label"
        ).rows
        count_cols = {
            "n": lookup(sizes, "label", "long"),
            "n_pages": lookup(page_counts, "label", "long"),
        }
        page_expr = "order_no * n_pages + position % n * n_pages div n AS page"
        assignments_df = ordered_df.withColumns(count_cols).selectExpr(
            "example_id", page_expr, "0 AS part"
        )
        candidates_df = self._compare(
            assignments_df.join(deduped_df, "example_id").selectExpr(
                "*", *HOME_PAGE_EXPRS
            )
        )
        return candidates_df.unionByName(self._zero_vectors(deduped_df))

    def _zero_vectors(self, deduped_df: DataFrame) -> DataFrame:
        """Return each class's first k + 1 zero vectors as candidates for all of its queries.

        Zero vectors are close to every other vector despite sharing no terms with it.
        """
        zero_vectors_df = deduped_df.filter("size(terms) = 0")
        zero_ids_df = (
            top_k_per_group(zero_vectors_df, ["label"], ["example_id"], self.k + 1)
            .groupBy("label")
            .agg(F.collect_list("example_id").alias("first"))
        )
        neighbour_expr = (
            "struct(sign(size(terms)) AS sq_distance, other AS neighbour_id)"
        )
        return (
            deduped_df.filter("asks")
            .join(F.broadcast(zero_ids_df), "label")
            .selectExpr(
                "content", f"transform(first, other -> {neighbour_expr}) AS nearest"
            )
        )


@dataclass(frozen=True)
class ExactSearch(_SparseSearch):
    """Exact nearest neighbour search on a tile grid that compares each query with each page once.

    Nearly all comments with the same reason share a term, so the cost is quadratic in class size.
    Tile size is bounded, which also bounds memory per task.
    """

    page_size: int = 2**15

    def _candidates(self, deduped_df: DataFrame, sizes: Mapping) -> DataFrame:
        page_counts = {
            label: math.ceil(size / self.page_size) for label, size in sizes.items()
        }
        # Many pages already give enough parallelism, so use larger parts to cut page replication.
        part_counts = {
            label: math.ceil(
                size
                / min(self.queries_per_tile * page_counts[label], 2 * self.page_size)
            )
            for label, size in sizes.items()
        }
        grid_cols = {
            "n_rows": lookup(page_counts, "label", "int"),
            "n_columns": lookup(part_counts, "label", "int"),
        }
        assignments_df = deduped_df.selectExpr(
            "*", "0 AS page", *HOME_PAGE_EXPRS
        ).withColumns(grid_cols)
        return self._compare(tiles.explode_to_tiles(assignments_df))


def _min_hashes(seed: Column) -> dict[str, Column]:
    """Build MinHash sort keys from the terms array. Rows sharing more terms match on more keys."""

    def min_hash(depth: int) -> Column:
        return F.array_min(
            F.transform("terms", lambda term: F.xxhash64(seed, F.lit(depth), term))
        )

    return {f"hash_{depth}": min_hash(depth) for depth in range(3)}
