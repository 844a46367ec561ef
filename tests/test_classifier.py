"""Tests for classifier scoring with broadcast and joined weights."""

import math

import pytest

from gripelens.functions.reasons import REASON_COLUMNS
from gripelens.model import RouteClasses, Model
from gripelens.operators.classifier import Classifier
from gripelens.operators.tfidf import MAX_BROADCAST_BYTES
from gripelens.plans import scoring_sql
from gripelens.plans.inputs import load_normalised_complaints
from gripelens.sources import schemas
from gripelens.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, settings

SHIPPING, LATE, PRICE, PICKUP = LABELS = (
    "Costo del envío",
    "Demoras en la entrega",
    "Precio del producto",
    "Problemas en el retiro en sucursal",
)

parametrize_broadcast_limits = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "joined"]
)


def make_classifier(
    spark, margins, max_broadcast_bytes=MAX_BROADCAST_BYTES, intercepts=(0.0,) * 4
):
    """Build a classifier that scores each single-word text as its margins plus the intercepts."""
    rows = [
        ("es", word, 2.0, [float(m) for m in word_margins])
        for word, word_margins in margins.items()
    ]
    terms_df = spark.createDataFrame(rows, schemas.MODEL_TERMS)
    return Classifier(
        Model({"es": RouteClasses(LABELS, intercepts)}, terms_df), max_broadcast_bytes
    )


def create_texts_df(spark, texts, route="es"):
    rows = [(route, text) for text in texts]
    return spark.createDataFrame(rows, "route string, normal_text string")


@parametrize_broadcast_limits
def test_margins_use_unit_vectors_and_intercepts(spark, limit):
    weights = {"aa": [1, 0, 0, 0], "bb": [0, 1, 0, 0], "aa bb": [0, 0, 1, 0]}
    classifier = make_classifier(spark, weights, limit, (0.0, 0.0, 0.0, -0.5))
    inverse_norm = 1 / math.sqrt(6)
    expected = {
        "aa aa x bb unknown": [2 * inverse_norm, inverse_norm, inverse_norm, -0.5],
        "unknown": [0.0, 0.0, 0.0, -0.5],
        "": [0.0, 0.0, 0.0, -0.5],
    }
    margins_df = classifier.margins(create_texts_df(spark, [*expected] * 2)).drop(
        "route"
    )
    assert_same_rows(margins_df, [*expected.items()] * 2)


@parametrize_broadcast_limits
def test_model_without_terms_predicts_from_intercepts(spark, limit):
    classifier = make_classifier(spark, {}, limit, (-1.0, 0.5, 0.0, -1.0))
    (row,) = classifier.evidence(create_texts_df(spark, ["algo"]), 3).collect()
    assert (row.first_reason, row.evidence) == (LATE, [])


@parametrize_broadcast_limits
def test_null_route_predicts_null_and_unknown_route_raises(spark, limit):
    classifier = make_classifier(spark, {"aa": [1, 0, 0, 0]}, limit)
    assert (
        classifier.predict(create_texts_df(spark, ["aa"], None))
        .first()
        .detraction_reason_1
        is None
    )
    with pytest.raises(Exception, match="no model of route"):
        classifier.predict(create_texts_df(spark, ["aa"], "fr")).collect()


@pytest.mark.parametrize("distinct_second", [False, True])
def test_top_two_breaks_ties_after_clipping(spark, distinct_second):
    margins = {
        "none": [-3, -2, -4, -5],
        "both": [2, 1, -1, -1],
        "one": [-1, -2, 0.5, -1],
    }
    ranked_df = make_classifier(spark, margins).top_two(
        create_texts_df(spark, margins), distinct_second
    )
    assert_same_rows(
        ranked_df.select(
            "normal_text", "first_reason", "first_prob", "second_reason", "gap"
        ),
        [
            ("none", LATE, 0.25, SHIPPING, 0.0),
            ("both", SHIPPING, 0.5, LATE if distinct_second else SHIPPING, 0.0),
            ("one", PRICE, 1.0, SHIPPING, 1.0),
        ],
    )


def test_predict_applies_business_rules(spark):
    def make_margins(first: str, second: str, gap: float) -> list[float]:
        return [{first: gap, second: -gap}.get(label, -1) for label in LABELS]

    margins = {
        "near": make_margins(LATE, SHIPPING, 0.29),
        "far": make_margins(LATE, SHIPPING, 0.31),
        "price": make_margins(PRICE, SHIPPING, 0.2),
        "pickup": make_margins(LATE, PICKUP, 0.44),
        "beyond": make_margins(LATE, PICKUP, 0.46),
        "unruled": make_margins(PRICE, PICKUP, 0.1),
        "mejor": make_margins(LATE, SHIPPING, 0.1),
    }
    predictions_df = make_classifier(spark, margins).predict(
        create_texts_df(spark, margins)
    )
    assert_same_rows(
        predictions_df.select("normal_text", *REASON_COLUMNS),
        [
            ("near", SHIPPING, 0.355, LATE, 0.645),
            ("far", LATE, 0.655, SHIPPING, 0.345),
            ("price", SHIPPING, 0.4, PRICE, 0.6),
            ("pickup", PICKUP, 0.28, LATE, 0.72),
            ("beyond", LATE, 0.73, PICKUP, 0.27),
            ("unruled", PRICE, 0.55, PICKUP, 0.45),
            ("mejor", "Outlier", 1.0, "", None),
        ],
    )


def test_model_above_broadcast_limit_matches_sql(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classifier = Classifier(warehouse.model(), max_broadcast_bytes=0)
        comments_df = load_normalised_complaints(warehouse)
        predictions_df = classifier.predict(comments_df).select(
            "survey_id", "route", *REASON_COLUMNS
        )
        assert_matches_sql(predictions_df, scoring_sql.PREDICTED_REASONS, odd_dir)
        top_terms_df = (
            classifier.evidence(comments_df, 3)
            .selectExpr("*", "posexplode(evidence)")
            .selectExpr(
                "survey_id", "route", "first_reason", "pos + 1 AS position", "col.*"
            )
        )
        assert_matches_sql(top_terms_df, scoring_sql.TOP_CONTRIBUTING_TERMS, odd_dir)


def test_joined_and_broadcast_margins_are_bitwise_identical(spark, monkeypatch):
    monkeypatch.setattr("gripelens.operators.tfidf.TEXTS_PER_BUNDLE", 3)
    words = [first + second for first in "abcde" for second in "abcdef"]
    weights = {
        word: [math.sin(n + y) for y in range(4)] for n, word in enumerate(words)
    }
    texts_df = create_texts_df(
        spark, [None, *(" ".join(words[n:]) for n in range(31))] * 2
    )
    broadcast_margins, joined_margins = (
        sorted(
            map(
                repr, make_classifier(spark, weights, limit).margins(texts_df).collect()
            )
        )
        for limit in (MAX_BROADCAST_BYTES, -1)
    )
    assert joined_margins == broadcast_margins
