"""Streaming jobs that extract and score detractor comments and join them to affect scores."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.functions.affect import build_affect_columns
from gripelens.jobs.publishing import publish_scored
from gripelens.jobs.scoring import score
from gripelens.model import Model
from gripelens.operators.classifier import Classifier
from gripelens.operators.responses import (
    IS_DETRACTOR_COMMENT,
    to_batch_schema,
    filter_detractor_comments,
    filter_recent_unpublished,
)
from gripelens.routes import ROUTES
from gripelens.session import run_concurrently, utc_now
from gripelens.sources import schemas
from gripelens.sources.frames import union_all
from gripelens.sources.scratch import pin
from gripelens.sources.workspace import Workspace
from gripelens.streaming.running import (
    Pace,
    deduplicate_stream,
    run_foreach_batch,
    run_stream,
)

_ORDER_IDS_SCHEMA = schemas.columns(ord_order_id=schemas.BIGINT)


def extract_pending(workspace: Workspace, pace: Pace = Pace()) -> DataFrame:
    """Append each new, unpublished detractor comment to the table pending/<route>.

    Orders are checked against a startup snapshot of published IDs, plus any published since.
    """
    published_table = workspace.published()
    start_version = published_table.version()
    snapshot = workspace.table("published_orders", _ORDER_IDS_SCHEMA)
    snapshot = snapshot.replace(
        _get_sorted_order_ids(published_table.read(start_version)),
        f"of-version-{start_version.number}",
    )
    comments_df = _read_comment_stream(workspace, pace)
    tables_by_route = {
        route.name: workspace.table(f"pending/{route.name}", comments_df.schema)
        for route in ROUTES
    }

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        published_ids_df = snapshot.union(
            published_table.read_since(start_version).select(*_ORDER_IDS_SCHEMA.names)
        )
        pending_df = pin(filter_recent_unpublished(pin(batch_df), published_ids_df))
        append_tasks = [
            partial(table.append, pending_df.filter(F.col("route") == route), load_id)
            for route, table in tables_by_route.items()
        ]
        run_concurrently(workspace.spark, *append_tasks)

    run_foreach_batch(
        deduplicate_stream(comments_df),
        append_batch,
        workspace,
        "extract_pending",
        pace,
    )
    return union_all(table.read() for table in tables_by_route.values())


def score_and_publish(
    workspace: Workspace,
    model: Model,
    run_time: datetime | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Classify and publish each distinct comment once, and return the rows the stream appended.

    Orders are checked against a snapshot taken when the stream first started, so later surveys
    for an order are also published. ``run_time`` defaults to each micro-batch's processing time.
    """
    stream_name = "score_and_publish"
    classifier = Classifier(model)
    published_table = workspace.published()
    snapshot = workspace.table("orders_before_stream", _ORDER_IDS_SCHEMA)
    if not snapshot.exists():
        snapshot.replace(_get_sorted_order_ids(published_table.read()))

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        unpublished_df = filter_recent_unpublished(pin(batch_df), snapshot.read())
        publish_scored(
            workspace,
            score(workspace, classifier, unpublished_df, run_time or utc_now()),
            load_id,
        )

    comments_df = _read_comment_stream(workspace, pace).select(
        "route", "order_id", "cust_id", "nota_nps", "comments", "end_date"
    )
    run_foreach_batch(
        deduplicate_stream(comments_df), publish_batch, workspace, stream_name, pace
    )
    return published_table.read_loads(
        load_id
        for load_id in published_table.load_ids()
        if load_id.startswith(stream_name)
    )


def join_affect(workspace: Workspace, pace: Pace = Pace()) -> DataFrame:
    """Join each detractor comment to the affect scores produced within 24 hours after ingestion."""
    inputs = workspace.inputs
    comments_df = inputs.stream("survey_responses", pace.files_per_batch).filter(
        IS_DETRACTOR_COMMENT
    )
    affect_columns = build_affect_columns(F.col("sentiment"), F.col("emotion"))
    scores_df = inputs.stream("affect_scores", pace.files_per_batch).select(
        "survey_id",
        "scored_at",
        affect_columns["sentiment"].alias("sentiment"),
        affect_columns["negative_emotion"].alias("negative_emotion"),
    )
    # Add the week to the join key so a survey's records only match scores that are close in time.
    weeks_expr = (
        "array(trunc(date(loaded_at), 'week'), trunc(date(loaded_at) + 1, 'week'))"
    )
    distinct_comments_df = deduplicate_stream(
        comments_df.select("survey_id", "loaded_at").dropna()
    )
    distinct_scores_df = deduplicate_stream(scores_df).selectExpr(
        "*", "trunc(date(scored_at), 'week') AS week"
    )
    joined_df = (
        distinct_comments_df.selectExpr(
            "*", f"explode(array_distinct({weeks_expr})) AS week"
        )
        .join(distinct_scores_df, ["survey_id", "week"])
        .filter("scored_at BETWEEN loaded_at AND loaded_at + INTERVAL 24 HOURS")
        .drop("week")
    )
    output_path = (workspace.root / "comment_affect").path
    writer = joined_df.writeStream.format("parquet").option("path", output_path)
    run_stream(writer, workspace, "join_affect", pace)
    return workspace.spark.read.schema(joined_df.schema).parquet(output_path)


def _get_sorted_order_ids(published_df: DataFrame) -> DataFrame:
    """Return distinct order IDs, sorted so that lookups can skip out-of-range Parquet pages."""
    order_ids_df = published_df.select("ord_order_id").dropna().distinct()
    return order_ids_df.repartitionByRange("ord_order_id").sortWithinPartitions(
        "ord_order_id"
    )


def _read_comment_stream(workspace: Workspace, pace: Pace) -> DataFrame:
    inputs = workspace.inputs
    responses_df = inputs.stream("survey_responses", pace.files_per_batch).filter(
        "end_date IS NOT NULL"
    )
    return to_batch_schema(
        filter_detractor_comments(responses_df, inputs.site_routes())
    )
