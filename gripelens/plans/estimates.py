"""Approximate aggregations with known error bounds and far less shuffle than exact queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions import periods
from gripelens.operators.responses import (
    IS_BUYER_DETRACTOR,
    select_routed_responses,
    with_normal_text,
)
from gripelens.operators.sketches import distinct_sketch, find_frequent_terms
from gripelens.operators.tfidf import explode_terms
from gripelens.plans.inputs import load_normalised_complaints
from gripelens.sources.warehouse import Warehouse

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 1-, 2- and 3-grams in the comments, for model sizing."""
    warehouse = Warehouse(spark, data_dir)
    responses = warehouse.read_spread("survey_responses").filter("comments IS NOT NULL")
    comments = with_normal_text(
        select_routed_responses(responses, warehouse.site_routes()),
        warehouse.stop_words(),
    )
    return (
        explode_terms(comments, ["route"])
        .groupBy("route", "n_words")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_estimate(distinct_sketch("term")).alias("n_terms"),
        )
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the terms that appear in at least ``min_share`` of detractor comments."""
    return find_frequent_terms(
        load_normalised_complaints(Warehouse(spark, data_dir)), min_share, error
    )


def approx_detractor_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct detractors per site and month, with totals labelled 'all'."""
    warehouse = Warehouse(spark, data_dir)
    detractors = warehouse.read("survey_responses").filter(IS_BUYER_DETRACTOR)
    monthly_sketches = (
        select_routed_responses(
            detractors.dropna(subset=["buyer_id", "end_date"]), warehouse.site_routes()
        )
        .groupBy("site", periods.response_month("end_date"))
        .agg(F.count("*").alias("n_rows"), distinct_sketch("buyer_id").alias("buyers"))
    )
    return (
        monthly_sketches.cube("site", "response_month")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("buyers").alias("buyers"))
        .filter("n_rows > 0")
        .selectExpr(
            "coalesce(site, 'all') AS site",
            "coalesce(date_format(response_month, 'yyyy-MM'), 'all') AS response_month",
            "n_rows",
            "hll_sketch_estimate(buyers) AS n_buyers",
        )
    )


def approx_confidence_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of the published top probability per reason and month to monitor drift."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "detraction_reason_1_prob", fractions, _QUANTILE_ACCURACY
    )
    return (
        Warehouse(spark, data_dir)
        .read("reason_predictions")
        .filter("detraction_reason_1_prob BETWEEN 0 AND 1")
        .dropna(subset=["detraction_reason_1", "response_end_dt"])
        .withColumnRenamed("detraction_reason_1", "reason")
        .groupBy("reason", periods.response_month("response_end_dt"))
        .agg(F.count("*").alias("n_rows"), quantiles.alias("probability"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "reason", "response_month", "n_rows", "inline(arrays_zip(pct, probability))"
        )
        .select("reason", "response_month", "pct", "n_rows", "probability")
    )
