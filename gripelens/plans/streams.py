"""Streaming queries, each run until all available input has been processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gripelens.plans.inputs import RUN_TIME
from gripelens.sources.workspace import Workspace
from gripelens.streaming import comments, dashboards, staged


def stream_extract_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and deduplicate unpublished detractor comments as they arrive."""
    return comments.extract_pending(Workspace(spark, data_dir))


def stream_score_and_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify detractor comments as they arrive, and publish each exactly once."""
    workspace = Workspace(spark, data_dir)
    return comments.score_and_publish(workspace, workspace.inputs.model(), run_time)


def stream_publish_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scored files as they arrive, keeping the latest record for each order."""
    return staged.publish_staged(Workspace(spark, data_dir))


def stream_daily_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily net promoter score per site, accounting for corrected responses."""
    return dashboards.daily_nps(Workspace(spark, data_dir))


def stream_reason_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published reasons over seven-day sliding windows."""
    return dashboards.reason_windows(Workspace(spark, data_dir))


def stream_join_affect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming detractor comments to affect scores produced within the next 24 hours."""
    return comments.join_affect(Workspace(spark, data_dir))
