"""Streaming job that publishes staged score files as they arrive."""

from pyspark.sql import DataFrame

from gripelens.operators.publishing import convert_staged, get_latest_per_order
from gripelens.session import run_concurrently
from gripelens.sources import schemas
from gripelens.sources.tables import Table
from gripelens.sources.workspace import Workspace
from gripelens.streaming.running import Pace, run_foreach_batch


def publish_staged(workspace: Workspace, pace: Pace = Pace()) -> DataFrame:
    """Publish the most recently updated staged row per order and return ``current_scores``.

    A micro-batch only appends its own latest row per order, so cost is independent of table size.
    """

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        converted_df, rejected_df = convert_staged(batch_df)
        run_concurrently(
            workspace.spark,
            lambda: _get_scores_table(workspace).append(
                get_latest_per_order(converted_df), load_id
            ),
            lambda: workspace.quarantine("staged_scores").append(rejected_df, load_id),
        )

    staged_df = workspace.inputs.stream("staged_scores", pace.files_per_batch)
    run_foreach_batch(staged_df, append_batch, workspace, "publish_staged", pace)
    return current_scores(workspace)


def current_scores(workspace: Workspace) -> DataFrame:
    """Return the latest row per order. Loads since the last compaction are merged on read."""
    version = _get_scores_table(workspace).version()
    scores_df = _get_scores_table(workspace).read(version)
    return get_latest_per_order(scores_df) if len(version.folders) > 1 else scores_df


def compact_scores(workspace: Workspace) -> DataFrame:
    """Rewrite the table without superseded rows. Run this while the stream is stopped."""
    base_version = _get_scores_table(workspace).version()
    return _get_scores_table(workspace).replace(
        current_scores(workspace), after=base_version
    )


def _get_scores_table(workspace: Workspace) -> Table:
    return workspace.table("current_scores", schemas.PUBLISHED)
