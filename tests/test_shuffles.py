"""Tests that queries shuffle only the data they need. All survey comments and ids are synthetic."""

import math
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import DataFrame

from gripelens.operators import tfidf
from gripelens.operators.relational import max_row_per_key
from gripelens.plans import satisfaction, satisfaction_sql
from gripelens.routes import SPANISH
from gripelens.session import run_concurrently
from tests.compare import assert_matches_sql, assert_same_rows, settings
from tests.tables import response

COMMON_TERMS = [("mal", 1.5), ("muy", 2.0), ("muy mal", 2.5), ("tarde", 3.0)]
RARE_TERMS = [("caja", 14.0), ("caja rota", 15.0), ("rota", 14.5), ("zumo", 15.0)]
COMMON_TERMS_BROADCAST_LIMIT = 150

DELAY_TEXT = "entrega lenta paquete perdido camion ruta semana espera"
DAMAGE_TEXT = "caja rota vidrio golpe pantalla rayada tapa suelta"


def collect_shuffle_exchanges(df: DataFrame) -> list:
    """Execute ``df`` and return the Exchange nodes in its physical plan, last shuffle first."""

    def iter_exchanges(node) -> Iterator:
        if node.nodeName() == "Exchange":
            yield node
        if node.nodeName().endswith("QueryStage"):
            yield from iter_exchanges(node.plan())
        for n in range(node.children().size()):
            yield from iter_exchanges(node.children().apply(n))

    df.collect()
    return list(iter_exchanges(df._jdf.queryExecution().executedPlan().executedPlan()))


def get_shuffle_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Return the first partitioning key and the number of rows written for each shuffle."""
    return sorted(
        (
            re.search(r"(\w+)#", exchange.outputPartitioning().toString()).group(1),
            exchange.metrics().apply("shuffleRecordsWritten").value(),
        )
        for exchange in collect_shuffle_exchanges(df)
    )


def make_labelled_example(
    example_id: int, label: str | None, comment: str | None
) -> dict:
    return {"example_id": example_id, SPANISH.label_column: label, "comments": comment}


def make_large_class_examples(label: str, phrase: str, first_id: int) -> list[dict]:
    """Build 1,500 labelled comments, each containing ``phrase`` and a unique word."""
    digits_to_letters = str.maketrans("0123456789", "bcfgjklpqt")
    ids = range(first_id, first_id + 1500)
    return [
        make_labelled_example(n, label, f"{phrase} z{n}".translate(digits_to_letters))
        for n in ids
    ]


@pytest.fixture
def terms(spark):
    return spark.createDataFrame(COMMON_TERMS + RARE_TERMS, "term string, idf double")


def test_texts_are_shuffled_once_and_joined_only_with_rare_terms(spark, terms):
    texts_df = spark.range(0, 50, 1, 1).selectExpr(
        "id AS example_id", "'muy mal caja' AS normal_text"
    )
    vectors_df = tfidf.Vocabulary(terms, COMMON_TERMS_BROADCAST_LIMIT).vectors(
        texts_df, "term"
    )
    # Only one of the three n-grams ending in "caja" is in the vocabulary.
    assert get_shuffle_row_counts(vectors_df) == [
        ("bundle_no", 1),
        ("bundle_no", 50),
        ("term", 3),
        ("term", 4),
    ]


def test_large_vocabulary_is_indexed_lazily_and_only_once(spark, terms, monkeypatch):
    original_index_terms = tfidf.index_terms
    index_calls = []
    monkeypatch.setattr(
        tfidf,
        "index_terms",
        lambda df: index_calls.append(df) or original_index_terms(df),
    )
    texts_df = spark.range(1).selectExpr("id AS example_id", "'zumo' AS normal_text")
    vocabulary = tfidf.Vocabulary(terms, max_broadcast_bytes=0)
    assert vocabulary.vectors(texts_df, "term").first().vector == {"zumo": 1.0}
    assert not index_calls

    def get_indexed_vector() -> dict:
        return vocabulary.vectors(texts_df).first().vector

    assert (
        run_concurrently(spark, get_indexed_vector, get_indexed_vector)
        == [{7: 1.0}] * 2
    )
    assert len(index_calls) == 1


@pytest.mark.parametrize("feature", ["term", "term_index"])
@pytest.mark.parametrize("room", [0, COMMON_TERMS_BROADCAST_LIMIT])
def test_batched_join_matches_broadcast_vectors_for_edge_case_texts(
    spark, terms, monkeypatch, feature, room
):
    edge_case_texts = [
        None,
        "",
        "x",
        "nada conocido",
        "mal mal mal",
        "muy mal\ncaja rota",
        "zumo",
        "tarde",
    ]
    rows = [
        (example_id, text) for example_id in (1, 1, None) for text in edge_case_texts
    ] + [(2, None)] * 9
    texts_df = spark.createDataFrame(
        rows, "example_id int, normal_text string"
    ).coalesce(2)
    monkeypatch.setattr(tfidf, "TEXTS_PER_BUNDLE", 5)

    def collect_entries(
        vocabulary: tfidf.Vocabulary, examples_df: DataFrame
    ) -> list[str]:
        vectors_df = vocabulary.vectors(examples_df, feature)
        entries_df = vectors_df.selectExpr(
            "example_id", "normal_text", "map_entries(vector)"
        )
        return sorted(map(repr, entries_df.collect()))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        join_vocabulary = tfidf.Vocabulary(terms, room)
        assert collect_entries(join_vocabulary, texts_df) == collect_entries(
            tfidf.Vocabulary(terms), texts_df
        )
        assert collect_entries(join_vocabulary, texts_df.limit(0)) == []


def test_repeat_detractors_does_not_shuffle_duplicate_or_unused_columns(
    spark, tiny_dir
):
    exchanges = collect_shuffle_exchanges(
        satisfaction.repeat_detractors(spark, tiny_dir)
    )
    buyer_shuffle_schema, _, survey_shuffle_schema = (
        exchange.schema().catalogString() for exchange in exchanges
    )
    assert survey_shuffle_schema.count("timestamp_ntz") == len(
        ["end_date", "loaded_at"]
    )
    assert "survey_id" not in buyer_shuffle_schema


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "id div 4000 AS key", "id % 2 AS version"
    )
    latest_df = max_row_per_key(df, ["key"], "version").filter("version > 0")
    assert get_shuffle_row_counts(latest_df) == [("key", 4)]


def test_max_row_per_key_selects_same_row_with_and_without_count(spark):
    values = product([None, "a", "b"], [None, 1], [None, 1.0, math.nan])
    pairs = enumerate(combinations_with_replacement(values, 2))
    rows = [(key or None, *row) for key, pair in pairs for row in pair]
    rows = spark.createDataFrame(
        rows, "key int, text string, version int, score double"
    )
    counted_df = max_row_per_key(rows, ["key"], "version", count_as="n").drop("n")
    assert_same_rows(max_row_per_key(rows, ["key"], "version"), counted_df)


def test_repeat_detractors_handles_corrections_ties_and_nulls(spark, workspace_with):
    first_ts = datetime(2023, 3, 1)
    correction_ts = datetime(2024, 2, 1)
    second_ts = first_ts + timedelta(days=90)
    last_ts = first_ts + timedelta(days=200)
    rows = [
        *[response(9, buyer_id=7, end_date=first_ts, detraction_reason_nps="Z")] * 2,
        response(
            2, buyer_id=7, end_date=second_ts, order_id=9, detraction_reason_nps="Y"
        ),
        response(
            3, buyer_id=7, end_date=second_ts, order_id=None, detraction_reason_nps=""
        ),
        response(
            4, buyer_id=7, end_date=last_ts, detraction_reason_nps=None, loaded_at=None
        ),
        *(
            response(5, buyer_id=7, **overrides)
            for overrides in ({}, {"nps": 1, "loaded_at": correction_ts})
        ),
        *(response(6, buyer_id=7, **overrides) for overrides in ({}, {"nps": 0})),
        *(response(7, buyer_id=buyer_id) for buyer_id in (7, 8)),
        response(8, buyer_id=7, end_date=None),
        *(response(n, buyer_id=None) for n in (10, 11)),
    ]
    data_dir = workspace_with(survey_responses=rows).inputs.root.path
    buyers_df = satisfaction.repeat_detractors(spark, data_dir)
    assert_same_rows(buyers_df, [(7, 4, 2, first_ts, last_ts, 1, "")])
    assert_matches_sql(buyers_df, satisfaction_sql.REPEAT_DETRACTORS, data_dir)
