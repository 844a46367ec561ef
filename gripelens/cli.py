"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from gripelens.errors import GripelensError
from gripelens.jobs import etl, intake, promotion, publishing, scoring, training
from gripelens.model import Model
from gripelens.operators.pretrained import onnx_scorer
from gripelens.operators.responses import EXTRACTION_LAG
from gripelens.operators.text_rules import NORMALISERS, TextRules
from gripelens.routes import ROUTES, Route, route_for_site
from gripelens.session import build_session, utc_now
from gripelens.sources.delimited import write_delimited
from gripelens.sources.frames import create_small_df
from gripelens.sources.warehouse import NamedTables
from gripelens.sources.workspace import Workspace
from gripelens.streaming import comments, dashboards, staged
from gripelens.streaming.running import Pace

Options = argparse.Namespace

_PUBLISHERS = {
    "append": publishing.publish_staged,
    "new-orders": publishing.publish_new_orders,
    "upsert": publishing.upsert_staged,
}
_COMPACTORS = {
    "published": publishing.compact_published,
    "current-scores": staged.compact_scores,
}
_STREAMS = {
    "extract": comments.extract_pending,
    "affect": comments.join_affect,
    "staged": staged.publish_staged,
    "nps": dashboards.daily_nps,
    "reasons": dashboards.reason_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 if it raises ``GripelensError``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not (options.work or options.publish_as):
        parser.error("one of --work and --publish-as is required")
    spark = build_session(options.master)
    inputs = options.data or NamedTables.in_database(spark, options.database)
    workspace = Workspace(spark, inputs, options.work, options.publish_as)
    try:
        result = options.job(workspace, options)
    except GripelensError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if options.show:
        result.show(options.show, truncate=60)
    print(f"{options.command}: {result.count()} rows")
    return 0


def _run_etl(workspace: Workspace, options: Options) -> DataFrame:
    """Write the training dataset (ETL_DATA) or the daily batch (BATCH_DATA) for a site's route."""
    run_date = options.run_time.date()
    source = _read_source(workspace, options, run_date, run_date)
    return etl.run_etl(workspace, options.step, options.site, run_date, source)


def _train(workspace: Workspace, options: Options) -> DataFrame:
    """Train the route's model on its stored dataset, and save the model and metrics."""
    site, rules = options.site, None
    if options.normaliser or options.transliterate:
        route = route_for_site(site)
        stop_words = workspace.inputs.stop_words().get(route.name, ())
        rules = TextRules(
            options.normaliser or "shared", options.transliterate, stop_words
        )
        etl.prepare_training(workspace, route, rules)
    return training.train_reason_model(
        workspace, site, options.min_df, options.max_terms, rules
    )


def _promote(workspace: Workspace, options: Options) -> DataFrame:
    """Retrain the route's model and promote it only if it outperforms the current model."""
    decision = promotion.retrain_and_promote(workspace, route_for_site(options.site))
    return create_small_df(
        workspace.spark, [decision] if decision else [], promotion.DECISIONS
    )


def _score(workspace: Workspace, options: Options) -> DataFrame:
    """Score the route's stored batch and publish the results."""
    routes = [route_for_site(options.site)]
    model = _load_model(workspace, options, routes)
    return scoring.score_and_publish(workspace, model, routes, options.run_time)


def _score_with_affect(workspace: Workspace, options: Options) -> DataFrame:
    """Score and publish a full day of the route's comments, including sentiment and emotion."""
    route = route_for_site(options.site)
    model = _load_model(workspace, options, [route])
    scorers = (
        tuple(map(onnx_scorer, options.affect_models))
        if options.affect_models
        else None
    )
    return scoring.score_with_affect(workspace, model, route, options.run_time, scorers)


def _daily(workspace: Workspace, options: Options) -> DataFrame:
    """Extract, score and publish for every incomplete run date. Safe to rerun."""
    end_date = options.run_time.date()
    start_date = options.since or end_date
    source = _read_source(workspace, options, start_date, end_date)
    return scoring.run_days(
        workspace, _load_model(workspace, options), start_date, end_date, source
    )


def _backfill(workspace: Workspace, options: Options) -> DataFrame:
    """Score and publish the backlog of comments in a single run."""
    last_day = options.last_day or options.run_time.date() - EXTRACTION_LAG
    return scoring.backfill(
        workspace, _load_model(workspace, options), last_day, options.run_time
    )


def _publish(workspace: Workspace, options: Options) -> DataFrame:
    """Publish the staged scores."""
    return _PUBLISHERS[options.mode](workspace, options.load_id)


def _rescore(workspace: Workspace, options: Options) -> DataFrame:
    """Rescore the entire published table."""
    return publishing.rescore_published(
        workspace, _load_model(workspace, options), options.run_time
    )


def _fill_affect(workspace: Workspace, options: Options) -> DataFrame:
    """Fill in missing sentiment and emotion values in the published table."""
    return publishing.fill_missing_affect(workspace, options.run_time)


def _repair(workspace: Workspace, options: Options) -> DataFrame:
    """Deduplicate rows that were published twice."""
    return publishing.repair_double_publishing(workspace)


def _compact(workspace: Workspace, options: Options) -> DataFrame:
    """Compact the small loads in the published table or the staged stream's output table."""
    return _COMPACTORS[options.table](workspace)


def _validate(workspace: Workspace, options: Options) -> DataFrame:
    """Validate the responses and quarantine the invalid ones."""
    return intake.validate_responses(workspace)


def _store_by_day(workspace: Workspace, options: Options) -> DataFrame:
    """Append missing responses to the date-partitioned store."""
    workspace.inputs.check("survey_responses")
    responses = workspace.inputs.read("survey_responses")
    return workspace.responses_by_day().catch_up(responses, options.load_id)


def _export(workspace: Workspace, options: Options) -> DataFrame:
    """Write the published table as pipe-delimited text."""
    published = workspace.published().read()
    write_delimited(published, options.to)
    return published


def _stream(workspace: Workspace, options: Options) -> DataFrame:
    """Run a streaming query until all available data is processed, or indefinitely with --every."""
    trigger = Pace(interval=options.every)
    if options.name == "score":
        return comments.score_and_publish(
            workspace, _load_model(workspace, options), pace=trigger
        )
    return _STREAMS[options.name](workspace, trigger)


def _read_source(
    workspace: Workspace, options: Options, start_date: date, end_date: date
) -> DataFrame | None:
    if not options.from_day_store:
        return None
    return workspace.responses_by_day().read_days(
        start_date - EXTRACTION_LAG, end_date - EXTRACTION_LAG
    )


def _load_model(
    workspace: Workspace, options: Options, routes: Sequence[Route] = ROUTES
) -> Model:
    if options.model == "trained":
        return workspace.models().load(*(route.name for route in routes))
    return workspace.inputs.model()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gripelens", description="Classify buyers' complaints."
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(
        "--database", help="database of the catalog that holds the input tables"
    )
    parser.add_argument("--work", help="folder for everything that jobs store")
    parser.add_argument(
        "--publish-as", metavar="NAME", help="catalog name of the published table"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="in UTC; default: now",
    )
    parser.add_argument(
        "--model",
        choices=("input", "trained"),
        default="input",
        help="score with the input tables' model, or with the one that train stored",
    )
    parser.add_argument(
        "--from-day-store",
        action="store_true",
        help="extract from what store-by-day wrote",
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="print the first N result rows"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, per_site: bool = False) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if per_site:
            subparser.add_argument(
                "--site", required=True, help="a site of the route, such as MLA"
            )
        return subparser.add_argument

    add_argument = add_command("etl", _run_etl, per_site=True)
    add_argument(
        "--step", required=True, help=f"{etl.TRAINING_STEP} or {etl.BATCH_STEP}"
    )
    add_argument = add_command("train", _train, per_site=True)
    add_argument(
        "--min-df", type=int, default=1, help="leave out terms in fewer comments"
    )
    add_argument(
        "--max-terms", type=int, help="keep only this many of the most widespread terms"
    )
    add_argument(
        "--normaliser",
        choices=NORMALISERS,
        help="prepare with these rules and store them too",
    )
    add_argument(
        "--transliterate",
        action="store_true",
        help="spell other scripts in ASCII first",
    )
    add_command("promote", _promote, per_site=True)
    add_command("score", _score, per_site=True)
    add_command("score-with-affect", _score_with_affect, per_site=True)(
        "--affect-models",
        nargs=2,
        metavar=("SENTIMENT", "EMOTION"),
        help="folders of exported models to run; default: the recorded answers",
    )
    add_command("daily", _daily)(
        "--since", type=date.fromisoformat, help="first run date"
    )
    add_command("backfill", _backfill)(
        "--last-day", type=date.fromisoformat, help="last response day"
    )
    add_argument = add_command("publish", _publish)
    add_argument("--mode", choices=_PUBLISHERS, default="append")
    add_argument("--load-id", help="a name under which this load is taken only once")
    add_command("rescore", _rescore)
    add_command("fill-affect", _fill_affect)
    add_command("repair", _repair)
    add_command("compact", _compact)(
        "--table", choices=_COMPACTORS, default="published"
    )
    add_command("validate", _validate)
    add_command("store-by-day", _store_by_day)(
        "--load-id", required=True, help="name of this delivery"
    )
    add_command("export", _export)(
        "--to", required=True, help="a folder that does not exist yet"
    )
    add_argument = add_command("stream", _stream)
    add_argument("name", choices=("score", *_STREAMS))
    add_argument("--every", metavar="INTERVAL", help="such as '1 minute'")
    return parser
