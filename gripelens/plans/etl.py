"""Extraction, corpus preparation and response ingestion."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions.literals import timestamp_ntz_literal
from gripelens.jobs import etl, intake
from gripelens.jobs.etl import BATCH_STEP, TRAINING_STEP, Request
from gripelens.operators.responses import get_latest_responses
from gripelens.plans.inputs import RUN_DATE
from gripelens.routes import PORTUGUESE, SPANISH
from gripelens.sources.warehouse import Warehouse
from gripelens.sources.workspace import Workspace

# Both steps on both routes, then a date without responses and a misspelt step.
ETL_REQUESTS = (
    Request(TRAINING_STEP, "MLA", RUN_DATE),
    Request(TRAINING_STEP, "MLB", RUN_DATE),
    Request(BATCH_STEP, "MLA", RUN_DATE),
    Request(BATCH_STEP, "MLB", RUN_DATE),
    Request(BATCH_STEP, "MLA", date(2022, 1, 6)),
    Request("batch_data", "MLA", RUN_DATE),
)


def extract_daily_es(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the Spanish route's unpublished detractor comments for ``run_date`` minus 3 days."""
    return etl.extract_batch(Workspace(spark, data_dir), SPANISH, run_date)


def extract_daily_pt(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the Portuguese route's unpublished detractor comments for ``run_date`` minus 3 days."""
    return etl.extract_batch(Workspace(spark, data_dir), PORTUGUESE, run_date)


def prepare_training_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Spanish training dataset, with encoded labels and normalised comments."""
    return etl.prepare_training(Workspace(spark, data_dir), SPANISH)


def prepare_training_pt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Portuguese training dataset, with encoded labels and normalised comments."""
    return etl.prepare_training(Workspace(spark, data_dir), PORTUGUESE)


def run_etl_step(
    spark: SparkSession, data_dir: str, requests: Sequence[Request] = ETL_REQUESTS
) -> DataFrame:
    """Run requests through the ETL entry point and report the status and row count of each."""
    return etl.run_requests(Workspace(spark, data_dir), requests)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid from invalid responses, and count the violations of each rule."""
    return intake.validate_responses(Workspace(spark, data_dir))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest record per survey, with a count of the records received."""
    return get_latest_responses(
        Warehouse(spark, data_dir).read("survey_responses"), "n_deliveries"
    )


def store_responses_by_day(
    spark: SparkSession, data_dir: str, update_from: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Write history by day, add responses loaded since ``update_from``, and return daily counts."""
    workspace = Workspace(spark, data_dir)
    workspace.inputs.check("survey_responses")
    responses = workspace.inputs.read("survey_responses")
    is_history = (F.col("loaded_at") < timestamp_ntz_literal(update_from)).eqNullSafe(
        True
    )
    store = workspace.responses_by_day()
    store.add(responses.filter(is_history), "history")
    store.add(responses.filter(~is_history), "update")
    return (
        store.read()
        .groupBy("response_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(load_id = 'update') AS n_new"),
            F.count_distinct("survey_id").alias("n_surveys"),
            F.count("comments").alias("n_comments"),
        )
    )
