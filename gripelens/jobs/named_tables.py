"""Daily job that reads catalog tables and publishes to a catalog table queryable with SQL."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gripelens.jobs import publishing, scoring
from gripelens.sources.warehouse import NamedTables
from gripelens.sources.workspace import Workspace

SOURCES = (
    "survey_responses",
    "reason_predictions",
    "staged_scores",
    "site_routes",
    "stop_words",
    "model_classes",
    "model_terms",
)


def publish_day(
    spark: SparkSession, sources: Mapping[str, str], target: str, run_date: date
) -> DataFrame:
    """Append the day's comments to ``target``, upsert the staged scores and compact the table.

    ``sources`` maps each entry in ``SOURCES`` to its catalog table name. A new ``target`` is
    initialised as a copy of reason_predictions. Outlier and quarantine tables use the target's name
    plus a suffix. Readers see a complete version of the table after each stage, even if the job is
    interrupted, and reruns are idempotent.
    """
    inputs = NamedTables(spark, sources)
    inputs.check(*SOURCES)
    workspace = Workspace(spark, inputs, published_as=target)
    scoring.run_days(workspace, inputs.model(), run_date, run_date)
    publishing.upsert_staged(workspace)
    publishing.compact_published(workspace)
    return spark.table(target)
