"""Sentiment and emotion queries for survey comments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions.affect import AFFECT_COLUMNS, predicted_label_probability
from gripelens.jobs import publishing
from gripelens.operators import affect
from gripelens.operators.pretrained import onnx_scorer
from gripelens.plans.inputs import RUN_TIME, load_complaints
from gripelens.sources.warehouse import Warehouse
from gripelens.sources.workspace import Workspace


def affect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each survey's latest stored predictions into sentiment and emotion columns."""
    return affect.get_latest_affect(Warehouse(spark, data_dir).read("affect_scores"))


def fill_missing_affect(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill sentiment and emotion for rows published while those models were disabled."""
    return publishing.fill_missing_affect(Workspace(spark, data_dir), run_time)


def apply_external_scorer(
    spark: SparkSession,
    data_dir: str,
    scorer: affect.Scorer = affect.punctuation_scorer,
) -> DataFrame:
    """Run a caller-supplied sentiment model on the raw text of every detractor comment."""
    comments = load_complaints(Warehouse(spark, data_dir))
    return affect.with_predictions(comments, "comments", answer=scorer).select(
        "survey_id",
        F.col("answer.output").alias("sentiment"),
        predicted_label_probability(F.col("answer")).alias("sentiment_prob"),
        "answer.probas",
    )


def pretrained_affect_scoring(
    spark: SparkSession, data_dir: str, sentiment_model: str, emotion_model: str
) -> DataFrame:
    """Score each detractor comment's sentiment and emotion, given two ONNX model directories."""
    predictions = affect.with_predictions(
        load_complaints(Warehouse(spark, data_dir)),
        "comments",
        sentiment=onnx_scorer(sentiment_model),
        emotion=onnx_scorer(emotion_model),
    )
    return affect.flatten_affect(predictions).select("survey_id", *AFFECT_COLUMNS)
