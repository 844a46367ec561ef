"""Broadcast and join strategies for applying model weights to texts, with identical results."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.errors import InvalidModelError
from gripelens.functions.reasons import TOP_CLASS_CODE
from gripelens.functions.terms import compute_tfidf_vectors
from gripelens.model import RouteClasses, Model
from gripelens.operators.relational import with_columns_no_pushdown
from gripelens.operators.tfidf import apply_with_term_lookup

CONTRIBUTION_DECIMALS = 9

_TERM_BATCH_SIZE = 8192
_MARGINS_TYPE = "array<double>"
_EVIDENCE_TYPE = "array<struct<term: string, contribution: double>>"


class _RouteWeights(NamedTuple):
    terms: pa.Array
    idf: np.ndarray
    weights: np.ndarray
    intercepts: tuple[float, ...]


def _split_by_route(
    model: Mapping[str, tuple], routes: pa.Array
) -> Iterator[tuple[np.ndarray, _RouteWeights]]:
    for route in routes.drop_null().unique().to_pylist():
        if route not in model:
            raise InvalidModelError(f"no model of route {route!r}")
        row_idx = pc.indices_nonzero(pc.equal(routes, route)).to_numpy()
        yield row_idx, _RouteWeights(*model[route])


def _restore_row_order(
    parts: list[tuple[np.ndarray, pa.Array]], n_rows: int, element_type: pa.DataType
) -> pa.Array:
    if not parts:
        return pa.nulls(n_rows, pa.list_(element_type))
    row_idx, results = zip(*parts)
    source_idx = np.full(n_rows, -1)
    source_idx[np.concatenate(row_idx)] = np.arange(sum(map(len, row_idx)))
    return pa.concat_arrays(results).take(pa.array(source_idx, mask=source_idx < 0))


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _as_arrays(
    table: pa.Table, classes: Mapping[str, RouteClasses]
) -> dict[str, tuple]:
    """Convert a model's term table to the ``_RouteWeights`` fields per route, sorted by term."""
    route_arrays = {}
    indexed_terms = table.select(["route", "term", "idf"]).append_column(
        "row", [np.arange(len(table))]
    )
    for route, (labels, intercepts) in classes.items():
        terms = indexed_terms.filter(pc.equal(indexed_terms["route"], route)).sort_by(
            "term"
        )
        route_arrays[route] = (
            terms["term"].combine_chunks().cast(pa.string()),
            terms["idf"].to_numpy(),
            _weights_by_class(table, terms["row"].to_numpy(), route, len(labels)),
            intercepts,
        )
    return route_arrays


def _weights_by_class(
    table: pa.Table, row_idx: np.ndarray, route: str, n_classes: int
) -> np.ndarray:
    """Build the class-by-term weight matrix for the rows at ``row_idx``.

    Weights account for most of a model's size, so they are copied only once.
    """
    matrix = np.empty((n_classes, len(row_idx)))
    positions = np.full(len(table), -1)
    positions[row_idx] = np.arange(len(row_idx))
    for batch in table.select(["weights"]).to_batches(_TERM_BATCH_SIZE):
        batch_positions, positions = np.split(positions, [len(batch)])
        is_selected = batch_positions >= 0
        weights = (
            batch["weights"]
            if is_selected.all()
            else batch["weights"].filter(is_selected)
        )
        if set(pc.list_value_length(weights).unique().to_pylist()) - {n_classes}:
            raise InvalidModelError(
                f"route {route!r} needs one weight per term and class"
            )
        matrix[:, batch_positions[is_selected]] = (
            weights.flatten().to_numpy().reshape(-1, n_classes).T
        )
    return matrix


def _compute_margins(
    route_arrays: Mapping[str, tuple], routes: pa.Array, texts: pa.Array
) -> pa.Array:
    parts = []
    for row_idx, model in _split_by_route(route_arrays, routes):
        text_idx, term_idx, tfidf = compute_tfidf_vectors(
            texts.take(row_idx), model.terms, model.idf
        )
        dot_products = [
            np.bincount(text_idx, tfidf * w[term_idx], len(row_idx))
            for w in model.weights
        ]
        margins = np.column_stack(dot_products) + model.intercepts
        lengths = np.full(len(row_idx), len(dot_products))
        parts.append((row_idx, _to_list_array(margins.ravel(), lengths)))
    return _restore_row_order(parts, len(routes), pa.float64())


def _compute_evidence(
    route_arrays: Mapping[str, tuple],
    routes: pa.Array,
    texts: pa.Array,
    class_codes: pa.Array,
    n_terms: int,
) -> pa.Array:
    parts = []
    fields = [pa.field("term", pa.string()), pa.field("contribution", pa.float64())]
    for row_idx, model in _split_by_route(route_arrays, routes):
        text_idx, term_idx, tfidf = compute_tfidf_vectors(
            texts.take(row_idx), model.terms, model.idf
        )
        weight = model.weights[class_codes.take(row_idx).to_numpy()[text_idx], term_idx]
        contribution = (tfidf * weight).round(CONTRIBUTION_DECIMALS)
        order = np.lexsort((-contribution, text_idx))
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_idx = order[(rank < n_terms) & (contribution[order] > 0)]
        columns = [model.terms.take(term_idx[top_idx]), contribution[top_idx]]
        evidence = pa.StructArray.from_arrays(columns, fields=fields)
        lengths = np.bincount(text_idx[top_idx], minlength=len(row_idx))
        parts.append((row_idx, _to_list_array(evidence, lengths)))
    return _restore_row_order(parts, len(routes), pa.struct(fields))


class BroadcastWeights:
    """Broadcasts the model so that scoring is a single pass with no shuffle."""

    def __init__(self, model: Model):
        route_arrays = _as_arrays(model.terms.toArrow(), model.classes)
        self._shared = model.terms.sparkSession.sparkContext.broadcast(route_arrays)

    def margins(self, df: DataFrame) -> DataFrame:
        """Add a margins column. Requires route and normal_text."""
        broadcast_model = self._shared

        @F.arrow_udf(_MARGINS_TYPE)
        def margins_udf(routes: pa.Array, texts: pa.Array) -> pa.Array:
            return _compute_margins(broadcast_model.value, routes, texts)

        return with_columns_no_pushdown(df, margins=margins_udf("route", "normal_text"))

    def evidence(self, df: DataFrame, n_terms: int) -> DataFrame:
        """Add an evidence column, an array of (term, contribution). Requires margins."""
        broadcast_model = self._shared

        @F.arrow_udf(_EVIDENCE_TYPE)
        def evidence_udf(
            routes: pa.Array, texts: pa.Array, class_codes: pa.Array
        ) -> pa.Array:
            return _compute_evidence(
                broadcast_model.value, routes, texts, class_codes, n_terms
            )

        return with_columns_no_pushdown(
            df, evidence=evidence_udf("route", "normal_text", F.expr(TOP_CLASS_CODE))
        )


class JoinedWeights:
    """Keeps the model as a DataFrame and joins each bundle of texts with the terms it contains."""

    def __init__(self, model: Model):
        self._classes = model.classes
        self._terms = model.terms.select("route", "term", "idf", "weights")

    def margins(self, df: DataFrame) -> DataFrame:
        """Add a margins column. Requires route and normal_text."""
        classes = self._classes

        def score_bundle(bundle: pa.RecordBatch, matched_terms: pa.Table) -> pa.Array:
            return _compute_margins(
                _as_arrays(matched_terms, classes),
                bundle["route"],
                bundle["normal_text"],
            )

        return apply_with_term_lookup(
            df, self._terms, f"margins {_MARGINS_TYPE}", score_bundle, ["route"]
        )

    def evidence(self, df: DataFrame, n_terms: int) -> DataFrame:
        """Add an evidence column, an array of (term, contribution). Requires margins."""
        classes = self._classes

        def explain_bundle(bundle: pa.RecordBatch, matched_terms: pa.Table) -> pa.Array:
            columns = bundle["route"], bundle["normal_text"], bundle["code"]
            return _compute_evidence(
                _as_arrays(matched_terms, classes), *columns, n_terms
            )

        top_class_df = df.withColumn("code", F.expr(TOP_CLASS_CODE))
        output_ddl = f"evidence {_EVIDENCE_TYPE}"
        return apply_with_term_lookup(
            top_class_df, self._terms, output_ddl, explain_bundle, ["route"]
        ).drop("code")
