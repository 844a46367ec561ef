"""Completeness, reconciliation and data quality checks for publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gripelens.functions import periods
from gripelens.jobs.scoring import DAILY_RUN_AT
from gripelens.operators import responses
from gripelens.operators.publishing import BAD_COLUMNS, HAS_PROBABILITIES
from gripelens.operators.relational import join_lookup, skewed_left_join
from gripelens.operators.responses import IS_BUYER, IS_BUYER_DETRACTOR, EXTRACTION_LAG
from gripelens.plans.inputs import RUN_DATE
from gripelens.sources import schemas
from gripelens.sources.warehouse import Warehouse


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses remaining after each extraction filter, per route and day."""
    warehouse = Warehouse(spark, data_dir)
    route = F.coalesce(responses.route_of_site(warehouse.site_routes()), F.lit("none"))
    # Only detractors need the order_id join key, so pre-aggregate all other rows without it.
    grouped = warehouse.read("survey_responses").groupBy(
        route.alias("route"),
        periods.response_day("end_date"),
        F.expr(f"IF({IS_BUYER_DETRACTOR}, order_id, NULL) AS order_id"),
        F.expr(f"{IS_BUYER} AS is_buyer"),
        F.expr(f"{IS_BUYER_DETRACTOR} AS is_detractor"),
        F.expr("comments IS NOT NULL AS has_comment"),
    )
    return (
        responses.with_publish_flag(
            grouped.count(), warehouse.read("reason_predictions")
        )
        .withColumn("waits", F.expr("is_detractor AND NOT is_published"))
        .groupBy("route", "response_day")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(is_buyer, count, 0)) AS n_buyer"),
            F.expr("sum(IF(is_detractor, count, 0)) AS n_detractor"),
            F.expr("sum(IF(waits, count, 0)) AS n_unpublished"),
            F.expr("sum(IF(waits AND has_comment, count, 0)) AS n_pending"),
        )
    )


def detractors_with_publish_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every detractor response with its quarter and any rows published for its order."""
    warehouse = Warehouse(spark, data_dir)
    detractors = warehouse.read("survey_responses").filter(IS_BUYER_DETRACTOR)
    detractors = responses.select_routed_responses(
        detractors, warehouse.site_routes()
    ).drop("nps")
    published = warehouse.read("reason_predictions")
    return skewed_left_join(detractors, "order_id", published, "ord_order_id").select(
        "survey_id",
        "site",
        "order_id",
        periods.response_year("end_date"),
        periods.response_quarter("end_date"),
        F.expr("coalesce(ord_order_id, -1) AS order_dup"),
        "detraction_reason_1",
        "aud_ins_dttm",
    )


def missed_run_days(
    spark: SparkSession, data_dir: str, last_day: date = RUN_DATE - EXTRACTION_LAG
) -> DataFrame:
    """Find ranges of consecutive days with detractor comments but no published rows."""
    warehouse = Warehouse(spark, data_dir)
    due_responses = warehouse.read("survey_responses").filter(
        responses.ended_by(last_day)
    )
    published = warehouse.read("reason_predictions")
    published_days = published.select(periods.response_day("response_end_dt"))
    missed_days = (
        responses.filter_detractor_comments(due_responses, warehouse.site_routes())
        .groupBy(periods.response_day("end_date"))
        .count()
        .join(published_days.distinct(), "response_day", "left_anti")
    )
    # Gaps and islands: with one row per day, consecutive days share the same date minus row number.
    island_key = F.date_sub(
        "response_day", F.row_number().over(Window.orderBy("response_day"))
    )
    return (
        missed_days.withColumn("stretch", island_key)
        .groupBy("stretch")
        .agg(
            F.min("response_day").alias("first_day"),
            F.max("response_day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("count").alias("n_comments"),
        )
        .drop("stretch")
    )


def missed_late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving comments (loaded after their daily run) per site and month."""
    warehouse = Warehouse(spark, data_dir)
    timestamped = warehouse.read("survey_responses").dropna(
        subset=["end_date", "loaded_at"]
    )
    lag = f"make_dt_interval({EXTRACTION_LAG.days}, {DAILY_RUN_AT.hour}, {DAILY_RUN_AT.minute})"
    cutoff = f"CAST(CAST(end_date AS date) AS timestamp_ntz) + {lag}"
    hours_late = F.expr(
        f"IF(loaded_at > {cutoff}, (loaded_at - ({cutoff})) div INTERVAL 1 HOUR, NULL)"
    )
    # Only late comments need the order_id join key, so pre-aggregate all other rows without it.
    comment_counts = (
        responses.filter_detractor_comments(timestamped, warehouse.site_routes())
        .withColumn("hours", hours_late)
        .groupBy(
            "site",
            periods.response_month("end_date"),
            F.expr("hours IS NOT NULL AS is_late"),
            F.expr("IF(hours IS NOT NULL, order_id, NULL) AS order_id"),
        )
        .agg(F.count("*").alias("n"), F.max("hours").alias("hours"))
    )
    return (
        responses.with_publish_flag(
            comment_counts, warehouse.read("reason_predictions")
        )
        .groupBy("site", "response_month")
        .agg(
            F.expr("sum(n) AS n_comments"),
            F.expr("sum(IF(is_late, n, 0)) AS n_late"),
            F.expr("sum(IF(is_late AND NOT is_published, n, 0)) AS n_lost"),
            F.expr("sum(IF(is_late, n, 0)) / sum(n) AS late_share"),
            F.expr("max(hours) AS max_hours_late"),
        )
    )


def reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published rows with detractor responses on order and exact comment, per month."""
    warehouse = Warehouse(spark, data_dir)
    source = warehouse.read("survey_responses").selectExpr(
        "order_id AS ord_order_id",
        "comments AS comment",
        f"({IS_BUYER_DETRACTOR}) IS TRUE AS detractor",
    )
    orders = source.groupBy("ord_order_id").agg(
        F.max("detractor").alias("has_detractor")
    )
    detractor_comments = source.filter("detractor").dropna().distinct()
    detractor_comments = detractor_comments.withColumnRenamed("detractor", "has_text")
    published = warehouse.read("reason_predictions")
    counts_by_order = (
        join_lookup(published, detractor_comments, ["ord_order_id", "comment"], "left")
        .groupBy("ord_order_id", periods.response_month("response_end_dt"), "has_text")
        .count()
    )
    status = """CASE
        WHEN ord_order_id IS NULL THEN 'no_order_id'
        WHEN has_detractor IS NULL THEN 'no_response'
        WHEN NOT has_detractor THEN 'not_detractor'
        WHEN has_text IS NULL THEN 'text_differs'
        ELSE 'matched'
    END AS status"""
    return (
        join_lookup(counts_by_order, orders, ["ord_order_id"], "left")
        .groupBy("response_month", F.expr(status))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("ord_order_id").alias("n_orders"),
        )
    )


def staged_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing: count the staged rows it would append, skip or quarantine, and why."""
    outcome = f"""CASE
        WHEN ({HAS_PROBABILITIES}) IS NOT TRUE THEN 'skipped'
        WHEN size(faults) = 0 THEN 'appended'
        ELSE 'quarantined'
    END AS outcome"""
    return (
        Warehouse(spark, data_dir)
        .read("staged_scores")
        .selectExpr("*", f"IF({HAS_PROBABILITIES}, {BAD_COLUMNS}, array()) AS faults")
        .groupBy(F.expr(outcome), F.array_join("faults", ", ").alias("bad_columns"))
        .agg(F.count("*").alias("n_rows"))
    )


def null_counts(
    spark: SparkSession, data_dir: str, table: str = "staged_scores"
) -> DataFrame:
    """Count missing (null or NaN) and empty values per column, by default in the staged scores."""

    def build_counts_expr(field: StructField) -> str:
        name = field.name
        is_nan = f"isnan({name})" if field.dataType == schemas.DOUBLE else "false"
        is_empty = f"{name} = ''" if field.dataType == schemas.STRING else "false"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count_if({name} IS NULL OR {is_nan}) AS n_missing,
            count_if({is_empty}) AS n_empty)"""

    df = Warehouse(spark, data_dir).read(table)
    profile = df.selectExpr(
        f"array({', '.join(map(build_counts_expr, df.schema))}) AS profile"
    )
    return profile.select(F.inline("profile"))
