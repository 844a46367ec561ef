"""Tests for batch job outputs, crash recovery and idempotency."""

import itertools
from datetime import date, timedelta
from pathlib import Path

import pytest

from gripelens import errors
from gripelens.cli import main
from gripelens.jobs import intake, named_tables, publishing, scoring
from gripelens.operators import publishing as rules
from gripelens.operators.affect import AffectPrediction, LazyScorer, with_predictions
from gripelens.plans import publishing_sql
from gripelens.plans.inputs import RUN_DATE, RUN_TIME
from gripelens.routes import SPANISH
from gripelens.sources import catalog
from gripelens.sources.folders import Folder
from gripelens.sources.workspace import Workspace
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import BATCH_DATE, published, response, staged

YESTERDAY = BATCH_DATE - timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def collect_order_ids(df) -> list:
    return sorted((row.ord_order_id for row in df.collect()), key=str)


def list_staging_tables(spark) -> list:
    staging_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("staging*")
    return [*spark.sql("SHOW TABLES LIKE 'staging*'").collect(), *staging_dirs]


def collect_side_table_rows(workspace: Workspace) -> list[list]:
    tables = workspace.outliers(), *map(
        workspace.quarantine, ("scored", "staged_scores")
    )
    return [table.read().collect() if table.exists() else [] for table in tables]


def test_scoring_works_without_stop_words(workspace_with):
    workspace = workspace_with(
        survey_responses=[response(1, comments="No sé")], stop_words=[]
    )
    assert scoring.run_days(
        workspace, workspace.inputs.model(), RUN_DATE, RUN_DATE
    ).isEmpty()
    assert collect_order_ids(workspace.outliers().read()) == [1]


def test_invalid_responses_are_quarantined_once_with_violated_rules(workspace_with):
    rows = [
        response(1),
        response(2, site="mla", nota_nps=11, order_id=None),
        response(3, nps=1),
    ]
    workspace = workspace_with(survey_responses=rows)
    intake.validate_responses(workspace)
    assert_same_rows(
        workspace.table("valid_responses").read().select("survey_id"), [(1,)]
    )
    assert_same_rows(
        workspace.quarantine("survey_responses")
        .read()
        .select("survey_id", "broken_rules"),
        [(2, ["unknown_site", "missing_id", "bad_score"]), (3, ["flag_mismatch"])],
    )


def test_skips_batch_already_published_by_another_job(workspace_with):
    workspace = workspace_with(survey_responses=[response(1)])
    model = workspace.inputs.model()
    scoring.run_days(workspace, model, RUN_DATE, RUN_DATE)
    assert scoring.score_and_publish(workspace, model, [SPANISH], RUN_TIME).isEmpty()
    assert collect_order_ids(workspace.published().read()) == [1]


def test_daily_runs_recover_from_crash_before_each_commit(
    spark, workspace_with, monkeypatch
):
    rows = [
        response(1, end_date=YESTERDAY),
        response(2, order_id=1),
        response(3, comments="Sí", end_date=YESTERDAY),
        response(4, order_id=3),
        response(5, buyer_id=None),
        response(6, site="MLB", end_date=YESTERDAY),
    ]
    workspace = workspace_with(survey_responses=rows)
    model = workspace.inputs.model()
    original_create_text = Folder.create_text
    crash_points = set()

    def crash_once_per_table_and_date(folder: Folder, name: str, text: str) -> bool:
        crash_point = (folder.path, len((workspace.root / "finished_runs").names()))
        if crash_point not in crash_points:
            crash_points.add(crash_point)
            raise SimulatedCrash
        return original_create_text(folder, name, text)

    def run_job():
        return scoring.run_days(
            workspace, model, RUN_DATE - timedelta(days=2), RUN_DATE
        )

    monkeypatch.setattr(Folder, "create_text", crash_once_per_table_and_date)
    for attempt in itertools.count():
        try:
            appended_df = run_job()
            break
        except SimulatedCrash:
            assert not list_staging_tables(spark)
    assert attempt >= 10
    assert_matches_sql(
        appended_df, publishing_sql.WEEK_OF_APPENDS, workspace.inputs.root.path
    )
    assert (
        collect_order_ids(run_job())
        == collect_order_ids(workspace.published().read())
        == [1, 3, 6]
    )
    assert collect_order_ids(workspace.outliers().read()) == [3]
    assert collect_order_ids(workspace.quarantine("scored").read()) == [5]


def test_each_staged_row_is_skipped_quarantined_or_appended(workspace_with):
    rows = [
        staged(1),
        staged(2, detraction_reason_2_prob="", nps=None),
        staged(3, detraction_reason_1_prob="0,25", cus_cust_id=None),
    ]
    workspace = workspace_with(staged_scores=rows, reason_predictions=[published(1)])
    publishing.publish_staged(workspace)
    assert collect_order_ids(workspace.published().read()) == [1, 1]
    assert_same_rows(
        workspace.quarantine("staged_scores")
        .read()
        .select("ord_order_id", "bad_columns"),
        [(3, ["cus_cust_id", "detraction_reason_1_prob"])],
    )


IDEMPOTENT_JOBS = {
    "new_orders": publishing.publish_new_orders,
    "named_append": lambda ws: publishing.publish_staged(ws, "delivery"),
    "upsert": publishing.upsert_staged,
    "repair": publishing.repair_double_publishing,
    "fill_affect": lambda ws: publishing.fill_missing_affect(ws, RUN_TIME),
    "rescore": lambda ws: publishing.rescore_published(ws, ws.inputs.model(), RUN_TIME),
    "backfill": lambda ws: scoring.backfill(
        ws, ws.inputs.model(), BATCH_DATE.date(), RUN_TIME
    ),
}


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    workspace = Workspace(spark, odd_dir, tmp_path)
    IDEMPOTENT_JOBS[job](workspace)
    first_run_rows = workspace.published().read().collect()
    side_table_rows = collect_side_table_rows(workspace)
    with pytest.raises(AssertionError):
        assert_same_rows(first_run_rows, workspace.inputs.read("reason_predictions"))
    IDEMPOTENT_JOBS[job](workspace)
    assert_same_rows(workspace.published().read(), first_run_rows)
    for actual, expected in zip(collect_side_table_rows(workspace), side_table_rows):
        assert_same_rows(actual, expected)


def test_backfill_adds_only_new_outliers_and_quarantined_rows(workspace_with):
    outliers = [response(1, comments="Sí")] * 2
    outliers += [response(2, comments="Sí", end_date=YESTERDAY)] * 3
    workspace = workspace_with(survey_responses=[*outliers, response(3, order_id=None)])
    model = workspace.inputs.model()
    scoring.run_days(workspace, model, RUN_DATE, RUN_DATE)
    scoring.backfill(workspace, model, BATCH_DATE.date(), RUN_TIME + timedelta(days=1))
    assert collect_order_ids(workspace.outliers().read()) == [1, 1, 2, 2, 2]
    assert collect_order_ids(workspace.quarantine("scored").read()) == [None]


def test_restart_after_crash_cleans_up_staging_tables(
    spark, workspace_with, monkeypatch
):
    def crash(*args):
        raise SimulatedCrash

    def run_job(session) -> list:
        ws = Workspace(session, workspace.inputs.root.path, workspace.root.path)
        return collect_order_ids(
            scoring.run_days(ws, ws.inputs.model(), RUN_DATE, RUN_DATE)
        )

    workspace = workspace_with(survey_responses=[response(1)])
    crashed_session = spark.newSession()
    restarted_session = spark.newSession()
    monkeypatch.setattr(crashed_session, "table", crash)
    monkeypatch.setattr(crashed_session.catalog, "dropTempView", crash)
    with pytest.raises(SimulatedCrash):
        run_job(crashed_session)
    assert list_staging_tables(crashed_session)
    assert run_job(restarted_session) == [1] and not list_staging_tables(
        restarted_session
    )


def test_catalog_table_updates_are_atomic_across_crashes(
    spark, workspace_with, tmp_path, monkeypatch
):
    inputs = workspace_with(
        survey_responses=[
            response(1),
            response(2, comments="Sí"),
            response(3, buyer_id=None),
        ],
        reason_predictions=[published(8), published(8), published(None)],
        staged_scores=[staged(8), staged(9), staged(10, nps=None)],
    ).inputs
    catalog.create_database("shop", Folder(spark, str(tmp_path / "the shop")))
    sources = {table: f"shop.raw_{table}" for table in named_tables.SOURCES}
    for table, name in sources.items():
        catalog.register_parquet(name, inputs.location(table))
    crash_points, snapshots = set(), []

    def crash_once_per_version(session, name, columns, folders) -> None:
        if (
            name == "shop.reasons"
            and tuple(folders) not in crash_points
            and len(crash_points) < 4
        ):
            crash_points.add(tuple(folders))
            raise SimulatedCrash
        catalog.point_view_at(session, name, columns, folders)
        snapshots.append(collect_order_ids(spark.sql("SELECT * FROM shop.reasons")))

    monkeypatch.setattr(
        "gripelens.sources.tables.point_view_at", crash_once_per_version
    )
    for _ in range(4):
        with pytest.raises(SimulatedCrash):
            named_tables.publish_day(spark, sources, "shop.reasons", RUN_DATE)
    named_tables.publish_day(spark, sources, "shop.reasons", RUN_DATE)
    states = [state for state, _ in itertools.groupby(snapshots)]
    assert states == [[8, 8, None], [1, 8, 8, None], [1, 8, 8, 9, None]]
    assert (
        spark.table("shop.reasons").filter("detraction_reason_1_prob = 0.75").count()
        == 3
    )
    side_table_orders = {
        "outliers": 2,
        "quarantine_scored": 3,
        "quarantine_staged_scores": 10,
    }
    for suffix, order_id in side_table_orders.items():
        assert collect_order_ids(spark.table(f"shop.reasons_{suffix}")) == [order_id]
    with pytest.raises(errors.SchemaError):
        mismatched_sources = {**sources, "staged_scores": sources["reason_predictions"]}
        named_tables.publish_day(spark, mismatched_sources, "shop.reasons", RUN_DATE)


def test_concurrent_loads_do_not_duplicate_orders(workspace_with, monkeypatch):
    workspace = workspace_with(staged_scores=[staged(1)])
    original_new_orders = rules.new_orders

    def inject_concurrent_write(rows, table):
        monkeypatch.undo()
        publishing.publish_new_orders(workspace)
        return original_new_orders(rows, table)

    monkeypatch.setattr(rules, "new_orders", inject_concurrent_write)
    with pytest.raises(errors.ConcurrentWriteError):
        publishing.publish_new_orders(workspace)
    assert collect_order_ids(workspace.published().read()) == [1]


def test_repair_archives_removed_duplicates(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, odd_dir, tmp_path)
    publishing.repair_double_publishing(workspace)
    combined_df = (
        workspace.published().read().union(workspace.table("removed_copies").read())
    )
    assert_same_rows(combined_df, workspace.inputs.read("reason_predictions"))


def test_publishes_with_custom_affect_scorers(workspace_with):
    def score_sentiment(texts):
        return [
            AffectPrediction("NEG", {"NEG": 0.9}) if "caro" in text else None
            for text in texts
        ]

    def score_emotion(texts):
        return [
            AffectPrediction("joy" if "caro" in text else "fear", {"fear": 0.7})
            for text in texts
        ]

    workspace = workspace_with(
        survey_responses=[response(1, comments="muy caro"), response(2)]
    )
    model = workspace.inputs.model()
    scorers = (score_sentiment, LazyScorer(lambda: score_emotion))
    scored_df = scoring.score_with_affect(workspace, model, SPANISH, RUN_TIME, scorers)
    assert_same_rows(
        scored_df.select(scored_df.columns[:1] + scored_df.columns[9:13]),
        [(1, "NEG", 0.9, "No emotion", 1.0), (2, "No sentiment", 1.0, "fear", 0.7)],
    )


def test_raises_when_scorer_returns_too_few_predictions(spark):
    texts_df = spark.createDataFrame([("a",), (None,)], "text string")
    with pytest.raises(Exception, match="shorter"):
        with_predictions(texts_df, "text", answer=lambda texts: []).collect()


def test_every_maintenance_command_runs(spark, workspace_with, tmp_path):
    workspace = workspace_with(
        survey_responses=[
            response(1),
            response(2, end_date=YESTERDAY),
            response(3, site="MLB"),
        ],
        staged_scores=[staged(4)],
    )
    common_args = (
        f"--data {workspace.inputs.root.path} --work {workspace.root.path} --show 1"
    )
    for command in (
        "validate",
        "store-by-day --load-id first",
        "--from-day-store daily",
        "backfill",
        "score-with-affect --site MLB",
        "publish --mode upsert",
        "rescore",
        "fill-affect",
        "repair",
        "compact",
        "stream score",
        "stream staged",
        "compact --table current-scores",
        "promote --site MLA",
        f"export --to {tmp_path / 'export'}",
    ):
        assert (
            main(f"{common_args} --run-time {RUN_TIME.isoformat()} {command}".split())
            == 0
        )
    assert collect_order_ids(workspace.published().read()) == [1, 2, 3, 4]


def test_cli_runs_etl_training_and_scoring_end_to_end(
    spark, tiny_dir, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        common_args = [
            "--data",
            tiny_dir,
            "--work",
            str(tmp_path),
            "--run-time",
            RUN_TIME.isoformat(),
        ]
        return main([*common_args, "--model", "trained", *args])

    assert run_cli("score", "--site", "MLA") == 1
    assert run_cli("etl", "--site", "MLA", "--step", "unknown") == 1
    assert run_cli("etl", "--site", "MLA", "--step", "ETL_DATA") == 0
    assert run_cli("train", "--site", "MLA") == 0
    assert run_cli("train", "--site", "MLA", "--transliterate") == 0
    assert run_cli("etl", "--site", "MLA", "--step", "BATCH_DATA") == 0
    assert run_cli("score", "--site", "MLA") == 0
    workspace = Workspace(spark, tiny_dir, tmp_path)
    initial_count = workspace.inputs.read("reason_predictions").count()
    added_count = workspace.published().read().count() - initial_count
    assert added_count > 0 and f"score: {added_count} rows" in capsys.readouterr().out
