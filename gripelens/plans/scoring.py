"""Batch scoring of all detractor comments with the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions import periods, reasons
from gripelens.functions.terms import tokens
from gripelens.plans.inputs import load_normalised_complaints, load_classifier
from gripelens.sources.warehouse import Warehouse
from gripelens.sources.workspace import Workspace


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and probability of each reason for every detractor comment."""
    warehouse = Warehouse(spark, data_dir)
    classifier = load_classifier(warehouse)
    return (
        classifier.probabilities(load_normalised_complaints(warehouse))
        .selectExpr("*", "posexplode_outer(probabilities) AS (y, probability)")
        .select(
            "survey_id",
            "route",
            F.col("y").cast("bigint"),
            F.get(classifier.labels(), "y").alias("label"),
            F.get("margins", "y").alias("margin"),
            "probability",
        )
    )


def top_two_reasons(
    spark: SparkSession, data_dir: str, distinct_second: bool = False
) -> DataFrame:
    """Return the two most likely reasons per detractor comment, before applying business rules."""
    warehouse = Warehouse(spark, data_dir)
    ranked = load_classifier(warehouse).top_two(
        load_normalised_complaints(warehouse), distinct_second
    )
    return ranked.select(
        "survey_id",
        "route",
        "first_reason",
        "first_prob",
        "second_reason",
        "second_prob",
        "gap",
    )


def distinct_second_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two reasons, breaking ties so that they are always distinct."""
    return top_two_reasons(spark, data_dir, distinct_second=True)


def predict_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top two reasons to publish per comment, applying outlier and swap rules."""
    warehouse = Warehouse(spark, data_dir)
    predictions = load_classifier(warehouse).predict(
        load_normalised_complaints(warehouse)
    )
    return predictions.select("survey_id", "route", *reasons.REASON_COLUMNS)


def rerank_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each swap rule overrides the model, per route and month."""
    warehouse = Warehouse(spark, data_dir)
    classifier = load_classifier(warehouse)
    comments = load_normalised_complaints(warehouse).filter(
        f"NOT {reasons.IS_STOCK_PHRASE}"
    )
    return (
        classifier.top_two(comments)
        .withColumn("max_gap", F.expr(reasons.SWAP_THRESHOLD))
        .filter("max_gap IS NOT NULL")
        .groupBy(
            "route", periods.response_month("end_date"), "first_reason", "second_reason"
        )
        .agg(
            F.expr("count(*) AS n_comments"),
            F.expr("count_if(gap <= max_gap) AS n_exchanged"),
            F.expr("avg(gap) AS mean_gap"),
        )
    )


def explain_first_reason(
    spark: SparkSession, data_dir: str, n_terms: int = 3
) -> DataFrame:
    """List the terms that contribute most to each detractor comment's primary reason."""
    warehouse = Warehouse(spark, data_dir)
    return (
        load_classifier(warehouse)
        .evidence(load_normalised_complaints(warehouse), n_terms)
        .selectExpr(
            "survey_id",
            "route",
            "first_reason",
            "posexplode(evidence) AS (place, found)",
        )
        .selectExpr(
            "survey_id", "route", "first_reason", "place + 1 AS position", "found.*"
        )
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stored models' monthly out-of-vocabulary rate as a retraining signal."""
    warehouse = Warehouse(spark, data_dir)
    vocabulary = (
        warehouse.read("model_terms")
        .filter("NOT contains(term, ' ')")
        .selectExpr("route", "term AS token", "true AS is_known")
    )
    group_keys = ["route", "response_month"]
    occurrences = (
        load_normalised_complaints(warehouse)
        .withColumn("text_id", F.expr("unhex(sha2(normal_text, 256))"))
        .select(
            "route",
            periods.response_month("end_date"),
            "text_id",
            F.posexplode_outer(tokens("normal_text")).alias("place", "token"),
        )
        .join(vocabulary, ["route", "token"], "left")
        .withColumn("unknown_token", F.expr("IF(is_known, NULL, token)"))
    )
    # Aggregate per distinct text and per distinct unknown token in a single pass.
    grouping_sets = [[*group_keys, "text_id"], [*group_keys, "unknown_token"]]
    counts = occurrences.groupingSets(
        grouping_sets, *group_keys, "text_id", "unknown_token"
    ).agg(
        F.expr("count_if(nvl(place, 0) = 0) AS comments"),
        F.expr("count(token) AS tokens"),
        F.expr("count(is_known) AS known"),
    )
    return (
        counts.groupBy(*group_keys)
        .agg(
            F.expr("sum(IF(text_id IS NULL, 0, comments)) AS n_comments"),
            F.expr("sum(IF(text_id IS NULL, 0, tokens)) AS n_tokens"),
            F.expr("sum(IF(text_id IS NULL, 0, tokens - known)) AS n_unknown"),
            F.expr("count(unknown_token) AS n_unknown_distinct"),
            F.expr("sum(IF(text_id IS NULL OR known > 0, 0, comments)) AS n_blind"),
        )
        .selectExpr("*", "try_divide(n_unknown, n_tokens) AS unknown_share")
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each stored model as an artifact, reload it and return its weights."""
    workspace = Workspace(spark, data_dir)
    model = workspace.inputs.model()
    workspace.models().save(model)
    return workspace.models().load(*model.classes).weight_table()
