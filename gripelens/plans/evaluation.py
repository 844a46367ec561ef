"""Evaluation of the stored models and their business rules on labelled comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gripelens.functions import reasons
from gripelens.operators import metrics
from gripelens.operators.classifier import Classifier
from gripelens.operators.publishing import IS_SCORABLE, with_order_route
from gripelens.operators.relational import share_of_total
from gripelens.operators.responses import with_normal_text
from gripelens.plans.inputs import prepare_examples, load_classifier
from gripelens.routes import ROUTES
from gripelens.session import run_concurrently
from gripelens.sources.frames import union_all
from gripelens.sources.warehouse import Warehouse
from gripelens.sources.workspace import Workspace

# Tolerance so that floating-point error does not push a boundary probability across a threshold.
_EPSILON = "1e-9"


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the precision, recall and F1 of the stored models for each reason."""
    workspace = Workspace(spark, data_dir)
    classifier, examples = _load_classifier_and_examples(workspace.inputs)
    scores = metrics.class_scores(
        classifier.first_reason(examples, "predicted"), ["route"]
    )
    return workspace.metrics("stored_models").replace(
        metrics.with_weighted_f1(scores, ["route"])
    )


def stored_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored models' confusion matrices, before and after the business rules."""
    classifier, examples = _load_classifier_and_examples(Warehouse(spark, data_dir))
    stages = "stack(2, 'model', first_reason, 'rules', detraction_reason_1) AS (stage, predicted)"
    return (
        classifier.predict(examples)
        .selectExpr("route", "label", stages)
        .groupBy("route", "stage", "label", "predicted")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", share_of_total("n_rows", "route", "stage", "label"))
    )


def rerank_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that each reranking rule would fix or break at each gap threshold."""
    classifier, examples = _load_classifier_and_examples(Warehouse(spark, data_dir))
    return (
        classifier.top_two(examples.filter(f"NOT {reasons.IS_STOCK_PHRASE}"))
        .filter(f"{reasons.SWAP_THRESHOLD} IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, 100, 5)) AS limit_pct")
        .selectExpr("*", f"gap <= limit_pct / 100 + {_EPSILON} AS exchanged")
        .groupBy("route", "first_reason", "second_reason", "limit_pct")
        .agg(
            F.expr("count_if(exchanged) AS n_exchanged"),
            F.expr("count_if(exchanged AND label = second_reason) AS n_fixed"),
            F.expr("count_if(exchanged AND label = first_reason) AS n_broken"),
        )
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top probability with accuracy in ten bins, per bin and at or above each bin."""
    classifier, examples = _load_classifier_and_examples(Warehouse(spark, data_dir))
    bins = (
        classifier.top_two(examples)
        .groupBy(
            "route",
            F.expr(f"int(least(floor(10 * first_prob + {_EPSILON}), 9)) AS bin"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(first_prob) AS mean_prob"),
            F.expr("count_if(first_reason = label) AS n_correct"),
        )
    )
    route_window = Window.partitionBy("route")
    cumulative_window = route_window.orderBy(F.desc("bin"))
    cumulative_count = F.sum("n_rows").over(cumulative_window)
    return bins.withColumns(
        {
            "accuracy": F.expr("n_correct / n_rows"),
            "coverage_from_bin": cumulative_count / F.sum("n_rows").over(route_window),
            "accuracy_from_bin": F.sum("n_correct").over(cumulative_window)
            / cumulative_count,
        }
    ).drop("n_correct")


def model_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rescoring the published comments would change their top reasons."""
    warehouse = Warehouse(spark, data_dir)
    classifier = load_classifier(warehouse)
    routed = with_order_route(
        warehouse.read_spread("reason_predictions"),
        warehouse.read("survey_responses"),
        warehouse.site_routes(),
    )
    texts = routed.filter(IS_SCORABLE).selectExpr(
        "route", "comment", "detraction_reason_1 AS old_reason"
    )
    return (
        classifier.predict(with_normal_text(texts, warehouse.stop_words(), "comment"))
        .groupBy(
            "route", "old_reason", F.col("detraction_reason_1").alias("new_reason")
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", share_of_total("n_rows", "route", "old_reason"))
    )


def _load_classifier_and_examples(warehouse: Warehouse) -> list:
    """Load the stored classifier and prepare the examples for all routes concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: Classifier(warehouse.model()),
        lambda: union_all(prepare_examples(warehouse, route) for route in ROUTES),
    )
