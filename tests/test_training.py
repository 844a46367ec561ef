"""Tests for the training queries, checking held-out accuracy and the final objective value."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from gripelens.errors import EmptyDatasetError
from gripelens.functions.reasons import SWAP_RULES
from gripelens.jobs import scoring
from gripelens.model import RouteClasses, Model
from gripelens.operators.corpus import allocate_test_counts
from gripelens.operators.text_rules import TextRules
from gripelens.plans import features_sql, publishing, publishing_sql, text
from gripelens.plans.inputs import RUN_TIME
from gripelens.sources import schemas
from tests.compare import assert_matches_sql, run_sql
from tests.optimum import SparseExamples
from tests.tables import read_rows, response


@pytest.fixture(scope="module")
def split(sample_dir) -> pd.DataFrame:
    return run_sql(features_sql.SPLIT, sample_dir).to_pandas()


def count_labels_in_split(split: pd.DataFrame, split_name: str) -> Counter:
    return Counter(split.label[split.split == split_name])


def weighted_f1(predictions: pd.DataFrame) -> float:
    support = Counter(predictions.label)
    predicted = Counter(predictions.predicted)
    true_positives = Counter(
        predictions.label[predictions.label == predictions.predicted]
    )
    scores = [
        n * 2 * true_positives[label] / (n + predicted[label])
        for label, n in support.items()
    ]
    return sum(scores) / len(predictions)


def assert_optimal(
    weights: pd.DataFrame, features: pd.DataFrame, examples: pd.DataFrame
) -> None:
    weight_matrix = weights.pivot(index="term", columns="label", values="weight")
    assert np.isfinite(weight_matrix.to_numpy()).all()
    term_weights = weight_matrix.drop("")
    row_indices = pd.Index(examples.example_id).get_indexer(features.example_id)
    col_indices = term_weights.index.get_indexer(features.term)
    assert min(row_indices.min(), col_indices.min()) >= 0
    feature_matrix = SparseExamples(
        row_indices, col_indices, features.value, (len(examples), len(term_weights))
    )
    for label in weight_matrix:
        targets = np.where(examples.label == label, 1, -1)
        objective = feature_matrix.objective(
            targets, term_weights[label].to_numpy(), weight_matrix[label][""]
        )
        assert objective <= 1.02 * feature_matrix.least_objective(targets) + 0.001


def test_allocates_test_counts_by_largest_remainder():
    assert allocate_test_counts({"a": 5, "b": 5, "Z": 1}) == {"a": 2, "b": 2, "Z": 0}
    assert allocate_test_counts({"b": 1, "a": 1, "Z": 1}) == {"b": 0, "a": 0, "Z": 1}
    assert (
        sum(allocate_test_counts({"a": 10**12 + 1, "b": 7}).values()) == 300_000_000_003
    )


def test_retraining_and_scoring(spark, sample_dir):
    result = publishing.retrain_and_score(spark, sample_dir)
    pending_sql = f"{publishing_sql.PENDING_COMMENTS} AND route = 'es' AND end_date::DATE = '2024-01-03'"
    keys = result.columns[:5]
    expected_sql = f"SELECT {', '.join(keys)} FROM ({publishing_sql.build_append_query(pending_sql)})"
    assert_matches_sql(result.select(keys), expected_sql, sample_dir)
    predictions = result.toPandas()
    max_gaps = {(rule.second, rule.first): rule.max_gap for rule in SWAP_RULES}
    for row in predictions.itertuples():
        prob_gap = row.detraction_reason_2_prob - row.detraction_reason_1_prob
        assert prob_gap <= max_gaps.get(
            (row.detraction_reason_1, row.detraction_reason_2), 0
        )
    assert (
        predictions.groupby("comment").detraction_reason_1_prob.nunique() == 1
    ).all()
    labelled = predictions[
        predictions.ticked_reason.isin(set(predictions.detraction_reason_1))
    ]
    assert (labelled.ticked_reason == labelled.detraction_reason_1).mean() >= 0.4


def test_nothing_is_published_if_upstream_job_fails(workspace_with):
    workspace = workspace_with(survey_responses=[response(1)])
    with pytest.raises(EmptyDatasetError):
        scoring.retrain_and_score(workspace, "MLA", RUN_TIME)
    assert workspace.published().read().isEmpty()


def test_daily_job_uses_model_text_rules_and_stop_words(spark, workspace_with):
    workspace = workspace_with(survey_responses=[response(1, comments="no Плохо hoy")])
    terms_df = spark.createDataFrame(
        [("es", "no ploh", 1.0, [-2.0, 2.0])], schemas.MODEL_TERMS
    )
    rules = {"es": TextRules(transliterates=True, stop_words=["hoy"])}
    workspace.models().save(
        Model({"es": RouteClasses(("usual", "own"), (1.0, -1.0))}, terms_df, rules)
    )
    appended_df = scoring.run_days(
        workspace, workspace.models().load("es"), *[RUN_TIME.date()] * 2
    )
    assert appended_df.first().detraction_reason_1 == "own"
