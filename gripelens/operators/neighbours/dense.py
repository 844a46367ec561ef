"""Nearest neighbour search for dense vectors, such as embeddings."""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.functions.literals import lookup
from gripelens.operators.neighbours import tiles
from gripelens.operators.neighbours.distances import (
    DISTANCE_TOLERANCE,
    as_matrix,
    dense_distances,
)
from gripelens.operators.neighbours.search import (
    HOME_PAGE_EXPRS,
    NeighbourSearch,
    content,
)
from gripelens.sources.frames import MAX_SMALL_ROWS, collect_small
from gripelens.sources.scratch import pin

# Centroids are broadcast, so cap their number. Past these limits, cells grow and split into tiles.
_MAX_CELLS = 2**15
_MAX_CELLS_PER_LABEL = 2**9
_SAMPLE_PER_CELL = 32
_K_MEANS_STEPS = 8


@dataclass(frozen=True)
class DenseSearch(NeighbourSearch):
    """Exact nearest neighbour search over equal-length arrays.

    Each class is clustered with k-means, and each cell is a page. A query probes another cell only
    if its radius reaches both that cell's bounding sphere and the hyperplane midway between the two
    centroids. This prunes most cells for clustered data, but few for uniform high-dimensional data.
    """

    measure = dense_distances

    page_size: int = 2**13

    def _as_arrays(self, vectors_df: DataFrame) -> DataFrame:
        return vectors_df.selectExpr(
            "example_id", "label", "vector AS values", content("vector")
        )

    def _candidates(self, deduped_df: DataFrame, sizes: Mapping) -> DataFrame:
        centroids_bc = deduped_df.sparkSession.sparkContext.broadcast(
            self._centroids(deduped_df, sizes)
        )

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for label, batch in _split_by_label(batches):
                distances = _centroid_distances(
                    as_matrix(batch["values"]), centroids_bc.value[label]
                )
                assigned = batch.append_column(
                    "page", pa.array(distances.argmin(axis=1))
                )
                yield assigned.append_column("offset", pa.array(distances.min(axis=1)))

        schema = deduped_df.selectExpr(
            "*", "bigint(NULL) AS page", "double(NULL) AS offset"
        ).schema
        paged_df = pin(deduped_df.mapInArrow(assign_cells, schema))
        home_page_df = paged_df.selectExpr("*", *HOME_PAGE_EXPRS)
        candidates_df = self._compare(
            tiles.split_oversized_pages(
                home_page_df, 2 * self.page_size, self.queries_per_tile
            )
        )
        if all(len(centroids) == 1 for centroids in centroids_bc.value.values()):
            return candidates_df

        candidates_df = pin(candidates_df)
        cell_radii = {
            label: np.zeros(len(centroids))
            for label, centroids in centroids_bc.value.items()
        }
        cell_radii_df = paged_df.groupBy("label", "page").max("offset")
        for label, page, radius in collect_small(
            cell_radii_df, "cells", _MAX_CELLS + MAX_SMALL_ROWS
        ):
            cell_radii[label][page] = radius

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for label, batch in _split_by_label(batches):
                row_idx, cell_idx = _find_candidate_cells(
                    batch, centroids_bc.value[label], cell_radii[label]
                )
                probes = batch.select(["label", "example_id", "radius"]).take(row_idx)
                yield probes.append_column("page", pa.array(cell_idx))

        queries_df = paged_df.join(self._radii(candidates_df, paged_df), "example_id")
        schema = queries_df.select("label", "example_id", "radius", "page").schema
        return candidates_df.union(
            self._compare_visits(
                queries_df.mapInArrow(generate_probes, schema), paged_df
            )
        )

    def _centroids(
        self, deduped_df: DataFrame, sizes: Mapping
    ) -> dict[object, np.ndarray]:
        """Fit each label's centroids on a sample of about ``_SAMPLE_PER_CELL`` vectors per cell."""
        max_cells = min(_MAX_CELLS_PER_LABEL, _MAX_CELLS // max(len(sizes), 1) + 1)
        n_cells = {
            label: min(math.ceil(n / self.page_size), max_cells)
            for label, n in sizes.items()
        }
        sample_intervals = {
            label: n // (_SAMPLE_PER_CELL * n_cells[label]) + 1
            for label, n in sizes.items()
        }

        def fit_k_means(sample: pa.Table) -> pa.Table:
            points = as_matrix(sample.sort_by("content")["values"])
            centroids = points[: n_cells[sample["label"][0].as_py()]].copy()
            for _ in range(_K_MEANS_STEPS):
                assignments = _centroid_distances(points, centroids).argmin(axis=1)
                for cell in np.unique(assignments):
                    centroids[cell] = points[assignments == cell].mean(axis=0)
            return pa.table(
                {"label": sample["label"][: len(centroids)], "values": list(centroids)}
            )

        is_sampled = (
            F.pmod(
                F.xxhash64("example_id"), lookup(sample_intervals, "label", "bigint")
            )
            == 0
        )
        sample_df = deduped_df.filter(is_sampled).select("label", "values", "content")
        centroids_df = sample_df.groupBy("label").applyInArrow(
            fit_k_means, sample_df.drop("content").schema
        )
        batches = centroids_df.toArrow().combine_chunks().to_batches()
        fitted = {
            label: as_matrix(batch["values"])
            for label, batch in _split_by_label(batches)
        }
        return {label: fitted.get(label, np.zeros((1, 1))) for label in sizes}


def _find_candidate_cells(
    queries: pa.RecordBatch, centroids: np.ndarray, cell_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, cell) indices for non-home cells that may have a vector within the radius."""
    row_idx = np.arange(len(queries))
    home_cells = queries["page"].to_numpy()
    distances = _centroid_distances(as_matrix(queries["values"]), centroids)
    search_radii = (
        np.sqrt(queries["radius"].to_numpy())[:, None] + DISTANCE_TOLERANCE * distances
    )
    separation = (
        _centroid_distances(centroids, centroids)[home_cells] + DISTANCE_TOLERANCE
    )
    beyond_plane = (
        distances**2 - distances[row_idx, home_cells, None] ** 2
        > 2 * separation * search_radii + DISTANCE_TOLERANCE * distances**2
    )
    is_candidate = (distances - cell_radii <= search_radii) & ~beyond_plane
    is_candidate[row_idx, home_cells] = False
    return np.nonzero(is_candidate)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point to each centroid.

    Uses differences because a matrix product loses precision for vectors far from the origin.
    """
    return np.column_stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )


def _split_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, pa.RecordBatch]]:
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        codes = labels.indices.to_numpy()
        groups = np.split(
            np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
        )
        yield from zip(labels.dictionary.to_pylist(), map(batch.take, groups))
