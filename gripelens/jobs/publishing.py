"""Jobs that append to or rewrite the published table."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gripelens.model import Model
from gripelens.operators import publishing
from gripelens.operators.affect import get_latest_affect
from gripelens.operators.classifier import Classifier
from gripelens.operators.relational import except_all_by_key
from gripelens.session import run_concurrently
from gripelens.sources.frames import repartition_if_small
from gripelens.sources.schemas import PUBLISHED, STAGED, check_schema
from gripelens.sources.scratch import pin
from gripelens.sources.tables import Table, TableVersion
from gripelens.sources.workspace import Workspace


def append_through_staging(
    workspace: Workspace,
    rows: DataFrame,
    load_id: str | None = None,
    after: TableVersion | None = None,
    side_writes: Sequence[Callable[[], object]] = (),
) -> DataFrame:
    """Append ``rows`` to the published table through a typed staging view, then drop the view.

    The staging view is a temporary view over a checkpoint. It is unique to this call, so concurrent
    runs cannot publish each other's rows, and it ends with the session even if the run is killed.
    ``side_writes`` run concurrently with staging and must succeed before anything is appended.
    """
    check_schema(rows.schema, PUBLISHED, "the rows to publish")
    spark = rows.sparkSession
    staging_view = f"staging_{uuid.uuid4().hex}"
    staging_df = rows.selectExpr(*PUBLISHED.names)
    try:
        run_concurrently(
            spark,
            lambda: pin(staging_df).createOrReplaceTempView(staging_view),
            *side_writes,
        )
        return workspace.published().append(spark.table(staging_view), load_id, after)
    finally:
        spark.catalog.dropTempView(staging_view)


def append_missing(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Append the ``rows`` missing from ``table``, using EXCEPT ALL semantics on ``key``."""
    read_version = table.version()
    missing_df = (
        except_all_by_key(rows, table.read(read_version), key)
        if read_version.number
        else rows
    )
    table.append(missing_df, after=read_version)


def publish_scored(
    workspace: Workspace,
    scored_df: DataFrame,
    load_id: str | None = None,
    after: TableVersion | None = None,
    choose: Callable[[DataFrame], DataFrame] | None = None,
    seen_before: bool = False,
) -> DataFrame:
    """Publish checkpointed, scored rows, routing outliers and rows without ids to side tables.

    ``choose`` optionally filters the publishable rows. Set ``seen_before`` if earlier runs may have
    processed some responses, so side tables get only missing rows. Returns the appended rows.
    """
    output_df = scored_df.selectExpr(*PUBLISHED.names)
    publishable_df = output_df.filter(publishing.IS_PUBLISHABLE)
    if choose:
        publishable_df = choose(publishable_df)

    def write_side_table(table: Table, condition: str) -> None:
        if seen_before:
            append_missing(table, output_df.filter(condition), publishing.RESPONSE_KEY)
        else:
            table.append(output_df.filter(condition), load_id)

    # Write side tables first: once an order is published, later runs skip its remaining rows.
    side_writes = (
        lambda: write_side_table(workspace.outliers(), publishing.IS_OUTLIER),
        lambda: write_side_table(
            workspace.quarantine("scored"), publishing.IS_UNIDENTIFIED
        ),
    )
    return append_through_staging(
        workspace, publishable_df, load_id, after, side_writes
    )


def publish_staged(workspace: Workspace, load_id: str | None = None) -> DataFrame:
    """Convert the staged scores and append them without deduplication."""
    return _process_staged(
        workspace,
        lambda df: append_through_staging(workspace, df, load_id),
        lambda quarantine, rejected_df: quarantine.append(rejected_df, load_id),
    )


def publish_new_orders(workspace: Workspace, load_id: str | None = None) -> DataFrame:
    """Append the latest staged row for each unpublished order.

    Fails without appending if another run publishes between the key check and the commit.
    """

    def publish(rows: DataFrame) -> DataFrame:
        table = workspace.published()
        read_version = table.version()
        new_df = publishing.new_orders(
            publishing.get_latest_per_order(rows), table.read(read_version)
        )
        return table.append(new_df, load_id, after=read_version)

    return _process_staged(
        workspace, publish, partial(append_missing, key=STAGED.names)
    )


def upsert_staged(workspace: Workspace, load_id: str | None = None) -> DataFrame:
    """Upsert the staged scores into the published table by order and return the full table."""

    def upsert(rows: DataFrame) -> DataFrame:
        source_df = publishing.get_latest_per_order(rows)
        return _rewrite_published(
            workspace, lambda df: publishing.upsert_published(df, source_df), load_id
        )

    return _process_staged(workspace, upsert, partial(append_missing, key=STAGED.names))


def rescore_published(
    workspace: Workspace, model: Model, run_time: datetime
) -> DataFrame:
    """Rescore all published comments with ``model`` and overwrite their reasons."""
    inputs = workspace.inputs
    classifier = Classifier(model)

    def rescore(published_df: DataFrame) -> DataFrame:
        responses_df = inputs.read("survey_responses")
        routed_df = publishing.with_order_route(
            repartition_if_small(published_df), responses_df, inputs.site_routes()
        )
        normalized_df = model.with_normal_text(routed_df, inputs.stop_words, "comment")
        scored_df = classifier.predict(publishing.nest_old_reasons(normalized_df))
        return publishing.apply_new_reasons(scored_df, run_time)

    return _rewrite_published(workspace, rescore)


def fill_missing_affect(workspace: Workspace, run_time: datetime) -> DataFrame:
    """Backfill sentiment and emotion for rows published while those models were disabled."""
    responses_df = workspace.inputs.read("survey_responses")
    affect_df = get_latest_affect(workspace.inputs.read("affect_scores"))
    return _rewrite_published(
        workspace,
        lambda df: publishing.fill_affect(df, responses_df, affect_df, run_time),
    )


def repair_double_publishing(workspace: Workspace) -> DataFrame:
    """Deduplicate the published table by response, moving duplicates to ``removed_copies``.

    Returns the retained rows with ``n_copies``, the original row count for each response.
    """
    table = workspace.published()
    read_version = table.version()
    published_df = table.read(read_version).selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS row_id"
    )
    deduped_df = pin(publishing.deduplicate_publications(published_df))
    duplicates_df = publishing.find_duplicate_publications(published_df, deduped_df)
    workspace.table("removed_copies", PUBLISHED).append(
        duplicates_df, f"from-version-{read_version.number}"
    )
    table.replace(deduped_df, after=read_version)
    return deduped_df.drop("row_id")


def compact_published(workspace: Workspace) -> DataFrame:
    """Compact the published table's small appends into a single load of evenly sized files."""
    return _rewrite_published(workspace, lambda df: df.hint("rebalance"))


def _process_staged(
    workspace: Workspace,
    publish: Callable[[DataFrame], DataFrame],
    write_rejected: Callable[[Table, DataFrame], object],
) -> DataFrame:
    """Convert staged rows, passing valid ones to ``publish`` and the rest to ``write_rejected``."""
    workspace.inputs.check("staged_scores", "reason_predictions")
    converted_df, rejected_df = publishing.convert_staged(
        workspace.inputs.read("staged_scores")
    )
    return run_concurrently(
        workspace.spark,
        lambda: publish(converted_df),
        lambda: write_rejected(workspace.quarantine("staged_scores"), rejected_df),
    )[0]


def _rewrite_published(
    workspace: Workspace,
    transform: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> DataFrame:
    table = workspace.published()
    read_version = table.version()
    return table.replace(
        transform(table.read(read_version)), load_id, after=read_version
    )
