"""Customer satisfaction reports based on survey scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions import periods
from gripelens.operators.responses import (
    IS_BUYER_DETRACTOR,
    IS_NPS_ELIGIBLE,
    get_latest_responses,
    select_leading_columns,
    select_routed_responses,
)
from gripelens.sources.warehouse import Warehouse

QUICK_REPEAT_INTERVAL = "INTERVAL 720 HOURS"


def nps_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net promoter score per site and quarter from deduplicated surveys."""
    warehouse = Warehouse(spark, data_dir)
    surveys = _load_current_surveys(warehouse, up_to="nps").filter(IS_NPS_ELIGIBLE)
    return (
        select_routed_responses(surveys, warehouse.site_routes())
        .groupBy(
            "site",
            periods.response_year("end_date"),
            periods.response_quarter("end_date"),
        )
        .agg(
            F.expr("count_if(nps = -1) AS n_detractors"),
            F.expr("count_if(nps = 0) AS n_passives"),
            F.expr("count_if(nps = 1) AS n_promoters"),
            F.expr("100 * sum(nps) / count(*) AS nps_score"),
            F.expr(
                "avg(nota_nps) FILTER (WHERE nota_nps BETWEEN 0 AND 10) AS mean_score"
            ),
        )
    )


def repeat_detractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers with multiple detractor responses and count their quick repeats.

    The data can be heavily skewed toward one buyer, so this avoids sorting a buyer's surveys.
    Instead, surveys are bucketed into periods of length ``QUICK_REPEAT_INTERVAL``. Every repeat
    within a period is quick, so only the gaps between a buyer's successive periods need checking.
    With about twelve periods per year, each buyer's array stays small regardless of survey count.
    """
    surveys = (
        _load_current_surveys(Warehouse(spark, data_dir), up_to="detraction_reason_nps")
        .filter(IS_BUYER_DETRACTOR)
        .dropna(subset=["buyer_id", "end_date"])
    )
    period = f"(end_date - TIMESTAMP_NTZ '0001-01-01') div {QUICK_REPEAT_INTERVAL}"
    selected_reason = "struct(end_date, survey_id, detraction_reason_nps AS reason)"
    # Emit each survey twice, keyed by period and by order, to compute both aggregates in one pass.
    stacked = surveys.selectExpr(
        "buyer_id",
        f"""stack(2,
            NULL, {period}, end_date, nvl2(detraction_reason_nps, {selected_reason}, NULL),
            order_id, NULL, NULL, NULL
        ) AS (order_id, period, end_date, ticked)""",
    )
    # Tasks emit groups in key order. Putting period first clusters similar rows for compression.
    pre_aggregated = stacked.groupBy("period", "order_id", "buyer_id").agg(
        F.expr("count(period) AS n"),
        F.expr("min(end_date) AS first_at"),
        F.expr("max(end_date) AS last_at"),
        F.expr("max(ticked) AS ticked"),
    )
    # Periods do not overlap, so ordering by period is now enough to find the latest reason.
    period_reason = "nvl2(ticked, struct(period, ticked.reason AS reason), NULL)"
    buyers = pre_aggregated.groupBy("buyer_id").agg(
        F.expr("sum(n) AS n_surveys"),
        F.expr("count(order_id) AS n_orders"),
        F.expr(
            "sort_array(collect_list(nvl2(period, struct(first_at, last_at), NULL))) AS spells"
        ),
        F.expr(f"max({period_reason}).reason AS last_ticked_reason"),
    )
    exceeds_interval = f"(spell, turn) -> spell.first_at - get(spells, turn - 1).last_at > {QUICK_REPEAT_INTERVAL}"
    return buyers.filter("n_surveys >= 2").selectExpr(
        "buyer_id",
        "n_surveys",
        "n_orders",
        "element_at(spells, 1).first_at AS first_at",
        "element_at(spells, -1).last_at AS last_at",
        f"n_surveys - 1 - size(filter(spells, {exceeds_interval})) AS n_quick_returns",
        "last_ticked_reason",
    )


def _load_current_surveys(warehouse: Warehouse, up_to: str) -> DataFrame:
    """Load the latest version of each survey, keeping only the columns up to ``up_to``."""
    return get_latest_responses(
        select_leading_columns(warehouse.read("survey_responses"), up_to)
    )
