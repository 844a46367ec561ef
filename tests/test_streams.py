"""Streams give the same result however their input arrives and wherever they are stopped."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gripelens.plans import streams_sql
from gripelens.plans.inputs import RUN_TIME
from gripelens.sources import schemas
from gripelens.sources.tables import Versions
from gripelens.sources.workspace import Workspace
from gripelens.streaming import comments, dashboards, staged
from gripelens.streaming.running import Pace
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows


def score_and_publish(workspace: Workspace, pace: Pace):
    return comments.score_and_publish(
        workspace, workspace.inputs.model(), RUN_TIME, pace
    )


STREAMS = {
    comments.extract_pending: (streams_sql.DISTINCT_PENDING, ["survey_responses"]),
    score_and_publish: (streams_sql.DISTINCT_APPENDS, ["survey_responses"]),
    comments.join_affect: (
        streams_sql.AFFECT_MATCHES,
        ["survey_responses", "affect_scores"],
    ),
    staged.publish_staged: (streams_sql.CURRENT_SCORES, ["staged_scores"]),
    dashboards.daily_nps: (streams_sql.DAILY_NPS, ["survey_responses"]),
    dashboards.reason_windows: (streams_sql.REASON_WINDOWS, ["reason_predictions"]),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_shuffled_files_with_stops_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, stream
):
    sql, arriving = STREAMS[stream]
    rows = {table: tables.read_rows(odd_dir, table) for table in schemas.INPUTS}
    data_dir = tables.write_inputs(
        odd_dir, tmp_path / "data", **rows | dict.fromkeys(arriving, [])
    )
    workspace = Workspace(spark, data_dir, tmp_path / "work")
    for table in arriving:
        rows[table] += rows[table][::3]
        random.Random(table).shuffle(rows[table])

    def deliver(*parts: int) -> None:
        for table in arriving:
            for part in parts:
                file = Path(data_dir, f"{table}.parquet", f"part-{part}.parquet")
                tables.write_parquet_file(table, rows[table][part::3], file)

    deliver(0)
    stream(workspace, Pace())
    deliver(1, 2)

    # Each table's next commit is followed by a stop, so that its micro-batch is replayed.
    commit, stopped = Versions.commit, set()

    def commit_and_stop(versions: Versions, *arguments) -> None:
        commit(versions, *arguments)
        if versions.root.path not in stopped:
            stopped.add(versions.root.path)
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Versions, "commit", commit_and_stop)
    while True:
        try:
            result = stream(workspace, Pace(files_per_batch=1))
            break
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
    assert_matches_sql(result, sql, data_dir)
    assert_matches_sql(stream(workspace, Pace()), sql, data_dir)


def test_the_newest_staged_row_stays_through_compaction(workspace_with):
    def scored(order: int, hour: int) -> dict:
        return tables.staged(
            order, nps=float(hour), aud_upd_dttm=f"2024-01-06 0{hour}:00:00"
        )

    workspace = workspace_with()
    folder = Path(workspace.inputs.location("staged_scores").path)
    for number, rows in enumerate([[(1, 5), (2, 1)], [(1, 3)], [(2, 7), (3, 0)]]):
        file = folder / f"{number}.parquet"
        tables.write_parquet_file("staged_scores", [scored(*row) for row in rows], file)
        staged.compact_scores(workspace)
        result = staged.publish_staged(workspace)
    for rows in (result, staged.compact_scores(workspace)):
        assert_same_rows(rows.select("ord_order_id", "nps"), [(1, 5), (2, 7), (3, 0)])


def test_state_entries_reach_python_in_small_batches(
    spark, workspace_with, monkeypatch
):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    limits = []
    pin = dashboards.pin

    def noted(rows):
        limits.append(int(rows.sparkSession.conf.get(setting)))
        return pin(rows)

    monkeypatch.setattr(dashboards, "pin", noted)
    workspace = workspace_with(
        survey_responses=[tables.response(n * 5000) for n in range(1500)]
    )
    result = dashboards.daily_nps(workspace)
    assert_matches_sql(result, streams_sql.DAILY_NPS, workspace.inputs.root.path)
    assert limits == [128] and spark.conf.get(setting, None) is None
