"""Publishing and maintenance jobs, run against a writable copy of the published table."""

import uuid
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gripelens.functions.reasons import REASON_COLUMNS
from gripelens.jobs import etl, named_tables, publishing, scoring
from gripelens.operators.publishing import RESPONSE_KEY
from gripelens.operators.responses import EXTRACTION_LAG
from gripelens.plans.inputs import RUN_DATE, RUN_TIME
from gripelens.routes import PORTUGUESE, SPANISH_SITE
from gripelens.session import run_concurrently
from gripelens.sources import catalog
from gripelens.sources.delimited import read_delimited, write_delimited
from gripelens.sources.schemas import PUBLISHED
from gripelens.sources.scratch import new_output_folder
from gripelens.sources.warehouse import Warehouse
from gripelens.sources.workspace import Workspace


def score_and_publish_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Extract the day's batches, classify them with the stored models and append the result."""
    workspace = Workspace(spark, data_dir)
    model, routes = run_concurrently(
        spark,
        workspace.inputs.model,
        partial(etl.extract_batches, workspace, run_time.date()),
    )
    return scoring.score_and_publish(workspace, model, routes, run_time)


def score_with_affect_and_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score and publish the daily Portuguese batch with its recorded sentiment and emotion."""
    workspace = Workspace(spark, data_dir)
    return scoring.score_with_affect(
        workspace, workspace.inputs.model(), PORTUGUESE, run_time
    )


def retrain_and_score(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Retrain the Spanish model, then score and publish the day's comments."""
    published = scoring.retrain_and_score(
        Workspace(spark, data_dir), SPANISH_SITE, run_time
    )
    return published.select(*RESPONSE_KEY, "ticked_reason", *REASON_COLUMNS)


def daily_runs_with_restart(
    spark: SparkSession,
    data_dir: str,
    first: date = RUN_DATE - timedelta(days=6),
    last: date = RUN_DATE,
) -> DataFrame:
    """Run resumable daily jobs over a date range (one week by default)."""
    workspace = Workspace(spark, data_dir)
    return scoring.run_days(workspace, workspace.inputs.model(), first, last)


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    last_day: date = RUN_DATE - EXTRACTION_LAG,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Score and publish all overdue detractor comments in one run."""
    workspace = Workspace(spark, data_dir)
    return scoring.backfill(workspace, workspace.inputs.model(), last_day, run_time)


def publish_staged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed staged scores, fill missing values and append them via staging."""
    return publishing.publish_staged(Workspace(spark, data_dir))


def publish_new_orders_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one staged row for each unpublished order."""
    return publishing.publish_new_orders(Workspace(spark, data_dir))


def upsert_staged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update published orders that have newer staged results, and insert the new orders."""
    return publishing.upsert_staged(Workspace(spark, data_dir))


def publish_to_named_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register inputs in a new database, then append to, merge into and compact a table in it.

    Returns the contents of that catalog table, queried by name with plain SQL.
    """
    database = f"gripelens_{uuid.uuid4().hex}"
    catalog.create_database(database, new_output_folder(spark, "database"))
    sources = {table: f"{database}.{table}" for table in named_tables.SOURCES}
    warehouse = Warehouse(spark, data_dir)
    registrations = (
        partial(catalog.register_parquet, sources[table], warehouse.location(table))
        for table in sources
    )
    run_concurrently(spark, *registrations)
    return named_tables.publish_day(
        spark, sources, f"{database}.published_reasons", run_date
    )


def rescore_published(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rescore the full published history with the stored models."""
    workspace = Workspace(spark, data_dir)
    return publishing.rescore_published(workspace, workspace.inputs.model(), run_time)


def repair_double_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows published by overlapping runs."""
    return publishing.repair_double_publishing(Workspace(spark, data_dir))


def export_pipe_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the published rows through pipe-delimited text, preserving types and values."""
    workspace = Workspace(spark, data_dir)
    export_path = (workspace.root / "export").path
    write_delimited(workspace.inputs.read_spread("reason_predictions"), export_path)
    return read_delimited(spark, export_path, PUBLISHED)
