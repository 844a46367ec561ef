"""Jobs that classify comments and publish the result."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.functions.periods import days_between
from gripelens.jobs import etl
from gripelens.jobs.publishing import publish_scored
from gripelens.jobs.training import train_reason_model
from gripelens.model import Model
from gripelens.operators import publishing, responses
from gripelens.operators.affect import (
    Scorer,
    flatten_affect,
    get_latest_affect,
    with_predictions,
)
from gripelens.operators.classifier import Classifier
from gripelens.operators.relational import join_lookup, prefilter_for_join
from gripelens.operators.responses import EXTRACTION_LAG
from gripelens.routes import Route, route_for_site
from gripelens.session import run_concurrently
from gripelens.sources.frames import union_all
from gripelens.sources.scratch import pin
from gripelens.sources.workspace import Workspace

DAILY_RUN_AT = time(6)


def score_and_publish(
    workspace: Workspace,
    model: Model,
    routes: Sequence[Route],
    run_time: datetime,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Classify and publish the stored batches for ``routes``, returning the appended rows.

    Skips orders published since extraction, so reruns and concurrent runs append no duplicates.
    The batch columns listed in ``keep`` are included in the result but not published.
    """
    if not routes:
        return workspace.published().read_loads([])
    table = workspace.published()
    read_version = table.version()
    batch_df = responses.filter_recent_unpublished(
        _read_stored_batches(workspace, routes), table.read(read_version)
    )
    scored_df = score(workspace, Classifier(model), batch_df, run_time, *keep)
    batch_ids = (
        f"{route.name}{workspace.batch(route).version().number}" for route in routes
    )
    appended_df = publish_scored(
        workspace, scored_df, "+".join(["batches", *batch_ids]), after=read_version
    )
    return scored_df.filter(publishing.IS_PUBLISHABLE) if keep else appended_df


def score_with_affect(
    workspace: Workspace,
    model: Model,
    route: Route,
    run_time: datetime,
    scorers: tuple[Scorer, Scorer] | None = None,
) -> DataFrame:
    """Publish one day of ``route`` with sentiment and emotion, including already published orders.

    Uses the (sentiment, emotion) ``scorers`` if provided, and otherwise the results stored in
    ``affect_scores``.
    """
    batch_df = etl.comments_due(workspace, run_time.date(), [route])
    if scorers:
        batch_df = flatten_affect(
            with_predictions(
                batch_df, "comments", sentiment=scorers[0], emotion=scorers[1]
            )
        )
    else:
        affect_df = workspace.inputs.read("affect_scores")
        batch_df, affect_df = prefilter_for_join(
            batch_df, "survey_id", affect_df, "survey_id"
        )
        batch_df = join_lookup(
            batch_df, get_latest_affect(affect_df), ["survey_id"], "left"
        )
    return publish_scored(
        workspace, score(workspace, Classifier(model), batch_df, run_time)
    )


def run_days(
    workspace: Workspace,
    model: Model,
    start_date: date,
    end_date: date,
    source: DataFrame | None = None,
) -> DataFrame:
    """Extract, score and publish each run date from ``start_date`` through ``end_date``.

    Safe to restart at any point: completed dates are recorded and skipped, and each date has its
    own load id, which makes writes idempotent. Returns the published rows for the whole range.
    """
    marker_dir = workspace.root / "finished_runs"
    run_dates = days_between(start_date, end_date)
    pending_dates = [
        day for day in run_dates if not (marker_dir / day.isoformat()).exists()
    ]
    classifier = Classifier(model)
    if len(pending_dates) > 1:
        # Scan the responses once and reuse the result for all dates.
        workspace.inputs.check("survey_responses")
        responses_df = (
            workspace.inputs.read("survey_responses") if source is None else source
        )
        date_filter = responses.ended_between(
            pending_dates[0] - EXTRACTION_LAG, end_date - EXTRACTION_LAG
        )
        source = pin(
            responses_df.filter(date_filter).filter(responses.IS_DETRACTOR_COMMENT)
        )
    for run_date in pending_dates:
        read_version = workspace.published().version()
        if routes := etl.extract_batches(workspace, run_date, source=source):
            run_time = datetime.combine(run_date, DAILY_RUN_AT)
            scored_df = score(
                workspace, classifier, _read_stored_batches(workspace, routes), run_time
            )
            publish_scored(
                workspace, scored_df, f"daily-{run_date}", after=read_version
            )
        marker_dir.create_text(
            run_date.isoformat(), " ".join(route.name for route in routes)
        )
    return workspace.published().read_loads(
        f"daily-{run_date}" for run_date in run_dates
    )


def backfill(
    workspace: Workspace, model: Model, end_date: date, run_time: datetime
) -> DataFrame:
    """Publish comments through ``end_date`` that were missed due to skipped runs or late arrival.

    As in the daily runs, only the earliest day of each order is published. Outliers and rows
    without ids are picked up by every backfill, but written to their side tables only once.
    """

    def filter_earliest_day(df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy("ord_order_id").agg(
            F.min("response_end_dt").alias("response_end_dt")
        )
        return join_lookup(df, earliest_df, earliest_df.columns, "left_semi")

    inputs = workspace.inputs
    inputs.check("survey_responses", "reason_predictions")
    table = workspace.published()
    read_version = table.version()
    responses_df = inputs.read_spread("survey_responses").filter(
        responses.ended_by(end_date)
    )
    comments_df = responses.to_batch_schema(
        responses.filter_detractor_comments(responses_df, inputs.site_routes())
    )
    unpublished_df = responses.filter_unpublished(comments_df, table.read(read_version))
    scored_df = score(workspace, Classifier(model), unpublished_df, run_time)
    return publish_scored(
        workspace,
        scored_df,
        after=read_version,
        choose=filter_earliest_day,
        seen_before=True,
    )


def retrain_and_score(workspace: Workspace, site: str, run_time: datetime) -> DataFrame:
    """Prepare, train, extract, score and publish for the route of ``site``, persisting each stage.

    Returns the published rows, each with the ``ticked_reason`` of its response.
    """
    route = route_for_site(site)
    run_concurrently(
        workspace.spark,
        lambda: etl.prepare_training(workspace, route),
        lambda: etl.extract_batch(workspace, route, run_time.date()),
    )
    train_reason_model(workspace, site)
    model = workspace.models().load(route.name)
    published_df = score_and_publish(
        workspace, model, [route], run_time, keep=["detraction_reason"]
    )
    return published_df.withColumnRenamed("detraction_reason", "ticked_reason")


def score(
    workspace: Workspace,
    classifier: Classifier,
    batch_df: DataFrame,
    run_time: datetime,
    *keep: str,
) -> DataFrame:
    """Classify a routed batch and checkpoint it in the published schema plus ``keep`` columns."""
    normalized_df = classifier.model.with_normal_text(
        batch_df, workspace.inputs.stop_words
    )
    return pin(
        publishing.to_published_schema(
            classifier.predict(normalized_df), run_time, *keep
        )
    )


def _read_stored_batches(workspace: Workspace, routes: Sequence[Route]) -> DataFrame:
    return union_all(
        workspace.batch(route).read().withColumn("route", F.lit(route.name))
        for route in routes
    )
