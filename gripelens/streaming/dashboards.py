"""Streaming jobs that maintain small aggregate tables for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.operators.responses import (
    IS_NPS_ELIGIBLE,
    select_leading_columns,
    select_routed_responses,
)
from gripelens.sources import schemas
from gripelens.sources.schemas import BIGINT, DATE, DOUBLE, STRING
from gripelens.sources.scratch import pin
from gripelens.sources.workspace import Workspace
from gripelens.streaming.corrections import SMALL_ARROW_BATCH_SETTINGS, build_changelog
from gripelens.streaming.running import Pace, run_foreach_batch, run_stream

WINDOW_DAYS = 7

_DAILY_NPS_SCHEMA = schemas.columns(
    site=STRING,
    response_day=DATE,
    n_surveys=BIGINT,
    n_detractors=BIGINT,
    n_promoters=BIGINT,
    nps_score=DOUBLE,
)
_REASON_WINDOWS_SCHEMA = schemas.columns(
    window_start=DATE, reason=STRING, window_end=DATE, n_rows=BIGINT, mean_prob=DOUBLE
)


def daily_nps(workspace: Workspace, pace: Pace = Pace()) -> DataFrame:
    """Maintain the daily net promoter score per site, using the latest record of each survey.

    The state holds only the columns that determine a survey's contribution. Each micro-batch
    retracts its surveys' old contributions and adds the new ones, without rescanning the input.
    """
    site_routes = workspace.inputs.site_routes()
    output_table = workspace.table("daily_nps", _DAILY_NPS_SCHEMA)
    count_columns = ("n_surveys", "n_detractors", "n_promoters")

    def sum_by_site_and_day(df: DataFrame) -> DataFrame:
        return df.groupBy("site", "response_day").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def apply_changes(changes_df: DataFrame, batch_id: int) -> None:
        signed_counts_df = select_routed_responses(
            changes_df.filter(IS_NPS_ELIGIBLE), site_routes
        ).selectExpr(
            "site",
            "CAST(end_date AS date) AS response_day",
            "sign AS n_surveys",
            "IF(nps = -1, sign, 0) AS n_detractors",
            "IF(nps = 1, sign, 0) AS n_promoters",
        )
        # Materialise so that the state advances exactly once, even if a replay skips the write.
        deltas_df = pin(sum_by_site_and_day(signed_counts_df))
        totals_df = (
            sum_by_site_and_day(
                output_table.read().drop("nps_score").unionByName(deltas_df)
            )
            .filter("n_surveys > 0")
            .selectExpr(
                "*", "100 * (n_promoters - n_detractors) / n_surveys AS nps_score"
            )
        )
        output_table.replace(totals_df, f"daily_nps-{batch_id}")

    responses_df = workspace.inputs.stream("survey_responses", pace.files_per_batch)
    changelog_df = build_changelog(
        select_leading_columns(responses_df, "nps"), "survey_id", "loaded_at"
    )
    # Compute the changelog in the stream's own session, the only one with the stream's settings.
    writer = changelog_df.writeStream.foreachBatch(apply_changes)
    run_stream(writer, workspace, "daily_nps", pace, SMALL_ARROW_BATCH_SETTINGS)
    return output_table.read()


def reason_windows(workspace: Workspace, pace: Pace = Pace()) -> DataFrame:
    """Maintain row count and mean probability per published reason over seven-day sliding windows.

    The state holds one row per day and reason. Only these aggregates are exploded into windows.
    """
    output_table = workspace.table("reason_windows", _REASON_WINDOWS_SCHEMA)
    daily_totals_df = (
        workspace.inputs.stream("reason_predictions", pace.files_per_batch)
        .selectExpr(
            "response_end_dt AS day",
            "detraction_reason_1 AS reason",
            "IF(detraction_reason_1_prob BETWEEN 0 AND 1, detraction_reason_1_prob, NULL) AS prob",
        )
        .dropna(subset=["day", "reason"])
        .groupBy("day", "reason")
        .agg(
            F.count("*").alias("n"),
            F.count("prob").alias("n_probs"),
            F.sum("prob").alias("sum"),
        )
    )

    def write_windows(batch_df: DataFrame, load_id: str) -> None:
        windows_df = (
            pin(batch_df)
            .selectExpr(
                "*", f"explode(sequence(day - {WINDOW_DAYS - 1}, day)) AS window_start"
            )
            .groupBy("window_start", "reason")
            .agg(
                F.sum("n").alias("n_rows"),
                F.try_divide(F.sum("sum"), F.sum("n_probs")).alias("mean_prob"),
            )
            .selectExpr("*", f"window_start + {WINDOW_DAYS} AS window_end")
        )
        output_table.replace(windows_df, load_id)

    run_foreach_batch(
        daily_totals_df, write_windows, workspace, "reason_windows", pace, "complete"
    )
    return output_table.read()
