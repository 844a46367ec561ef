"""Bounded-size sketches that approximate aggregates whose exact result needs a full shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions.terms import count_document_frequencies
from gripelens.sources.scratch import pin

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate ``column`` into a mergeable HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def find_frequent_terms(
    comments: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Find the terms in at least a ``min_support`` fraction of each route's normalised comments.

    Uses single-pass lossy counting (Manku and Motwani 2002). Each batch emits only the terms in
    more than a ``max_error`` fraction of its comments, so n_comments undercounts by at most
    ``max_error`` times n_total and never overcounts. No term that reaches ``min_support`` is missed.
    """

    def count_batch_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for route in batch["route"].unique():
                texts = batch["normal_text"].filter(pc.equal(batch["route"], route))
                terms, counts = count_document_frequencies(texts)
                frequent_indices = np.flatnonzero(counts > max_error * len(texts))
                # The empty term is a sentinel that carries the total comment count.
                output_terms = pa.concat_arrays(
                    [terms.take(frequent_indices), pa.array([""])]
                )
                yield pa.record_batch(
                    [
                        pa.repeat(route, len(output_terms)),
                        output_terms,
                        np.append(counts[frequent_indices], len(texts)),
                    ],
                    ["route", "term", "n"],
                )

    counts = pin(
        comments.select("route", "normal_text")
        .mapInArrow(count_batch_terms, "route string, term string, n bigint")
        .groupBy("route", "term")
        .agg(F.sum("n").alias("n_comments"))
    )
    route_totals = counts.filter("term = ''").selectExpr(
        "route", "n_comments AS n_total"
    )
    return (
        counts.filter("term != ''")
        .join(F.broadcast(route_totals), "route")
        .filter(
            F.col("n_comments") >= (min_support - max_error) * F.col("n_total") - 1e-9
        )
    )
