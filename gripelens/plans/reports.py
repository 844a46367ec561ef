"""Reports on the published reasons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gripelens.functions import periods
from gripelens.functions.affect import NO_ANSWER_DEFAULTS
from gripelens.operators.relational import share_of_total, top_k_per_group
from gripelens.operators.responses import (
    IS_BUYER,
    IS_BUYER_DETRACTOR,
    min_site_value_per_order,
    select_routed_responses,
)
from gripelens.sources.warehouse import Warehouse


def reason_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the published primary reasons by row count."""
    published = _load_published_reasons(Warehouse(spark, data_dir))
    counts = published.groupBy("reason").agg(F.count("*").alias("n_rows"))
    position = F.row_number().over(Window.orderBy(F.desc("n_rows"), "reason"))
    return counts.withColumns({"share": share_of_total("n_rows"), "position": position})


def newest_comments_by_reason(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the latest distinct comments for each published reason."""
    columns = ["reason", "response_end_dt", "ord_order_id", "comment"]
    comments = (
        _load_published_reasons(Warehouse(spark, data_dir)).select(*columns).dropna()
    )
    sort_keys = [F.desc("response_end_dt"), F.desc("ord_order_id"), "comment"]
    # Take the top n per reason within each input partition first to minimise the shuffle.
    partition_rank = F.dense_rank().over(
        Window.partitionBy("task", "reason").orderBy(*sort_keys)
    )
    candidates = (
        comments.withColumn("task", F.spark_partition_id())
        .withColumn("rank", partition_rank)
        .filter(F.col("rank") <= n)
        .select(*columns)
    )
    latest_comments = top_k_per_group(candidates.distinct(), ["reason"], sort_keys, n)
    return latest_comments.select("reason", "position", *columns[1:])


def reason_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reason's quarterly share of a site's complaints with the previous quarter."""
    warehouse = Warehouse(spark, data_dir)
    routed_sites = {site: site for site in warehouse.site_routes()}
    order_sites = min_site_value_per_order(
        warehouse.read("survey_responses"), routed_sites, "site"
    )
    complaints = _load_published_reasons(warehouse).select(
        "ord_order_id",
        "reason",
        F.expr("trunc(response_end_dt, 'quarter') AS quarter"),
    )
    counts = (
        complaints.dropna()
        .distinct()
        .join(order_sites, "ord_order_id", "left")
        .groupBy(F.expr("coalesce(site, 'unknown') AS site"), "quarter", "reason")
        .agg(F.count("*").alias("n_orders"))
    )
    prev_quarter = Window.orderBy(
        F.expr("4 * year(quarter) + quarter(quarter)")
    ).rangeBetween(-1, -1)
    prev_count = F.coalesce(
        F.sum("n_orders").over(prev_quarter.partitionBy("site", "reason")), F.lit(0)
    )
    return counts.select(
        "site",
        periods.response_year("quarter"),
        periods.response_quarter("quarter"),
        "reason",
        "n_orders",
        share_of_total("n_orders", "site", "quarter").alias("share"),
        (prev_count / F.sum("n_orders").over(prev_quarter.partitionBy("site"))).alias(
            "previous_share"
        ),
    )


def complaint_rate_by_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reason's complaint rate among surveyed orders, per site and shipping mode."""
    warehouse = Warehouse(spark, data_dir)
    group_keys = ["site", "shipping_seller"]
    surveys = warehouse.read("survey_responses").filter(
        f"{IS_BUYER} AND order_id IS NOT NULL"
    )
    orders = (
        select_routed_responses(surveys, warehouse.site_routes())
        .select(*group_keys, "order_id")
        .distinct()
    )
    complaints = (
        _load_published_reasons(warehouse)
        .selectExpr("ord_order_id AS order_id", "reason")
        .distinct()
    )
    # The row with a null reason holds the group's total order count.
    counts = (
        orders.join(complaints, "order_id")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy(*group_keys, "reason")
        .agg(F.count("*").alias("n_orders"))
    )
    return (
        counts.withColumn(
            "n_surveyed_orders", F.max("n_orders").over(Window.partitionBy(*group_keys))
        )
        .filter("reason IS NOT NULL")
        .selectExpr("*", "n_orders / n_surveyed_orders AS rate")
    )


def affect_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each reason by sentiment and negative emotion, for rows where those models ran."""
    default_labels = {
        name: NO_ANSWER_DEFAULTS[name] for name in ("sentiment", "negative_emotion")
    }
    has_emotion = F.col("negative_emotion") != default_labels["negative_emotion"]
    probability = F.col("negative_emotion_prob")
    return (
        _load_published_reasons(Warehouse(spark, data_dir))
        .fillna(default_labels)
        .filter("sentiment != '' AND negative_emotion != ''")
        .groupBy("reason", *default_labels)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.when(has_emotion & probability.between(0, 1), probability)).alias(
                "mean"
            ),
        )
        .withColumn("share", share_of_total("n_rows", "reason"))
        .selectExpr(
            "reason", *default_labels, "n_rows", "share", "mean AS mean_emotion_prob"
        )
    )


def reason_daily_trend(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare each reason's daily share with its trailing baseline to detect spikes."""
    daily_counts = (
        _load_published_reasons(Warehouse(spark, data_dir))
        .select("ord_order_id", "response_end_dt", "reason")
        .dropna()
        .distinct()
        .groupBy("response_end_dt", "reason")
        .count()
    )
    baseline_total = F.sum("n_before").over(Window.partitionBy("response_end_dt"))
    return (
        daily_counts.selectExpr("*", f"explode(sequence(0, {baseline_days:d})) AS age")
        .groupBy(F.expr("response_end_dt + age AS response_end_dt"), "reason")
        .agg(
            F.expr("sum(IF(age = 0, count, 0)) AS n_orders"),
            F.expr("sum(IF(age > 0, count, 0)) AS n_before"),
        )
        .withColumn("baseline_share", F.try_divide("n_before", baseline_total))
        .filter("n_orders > 0")
        .withColumn("share", share_of_total("n_orders", "response_end_dt"))
        .selectExpr(
            "response_end_dt",
            "reason",
            "n_orders",
            "share",
            "baseline_share",
            "try_divide(share, baseline_share) AS lift",
        )
    )


def ticked_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate buyer-selected reasons against the published predictions."""
    warehouse = Warehouse(spark, data_dir)
    selected_reasons = (
        warehouse.read("survey_responses")
        .filter(IS_BUYER_DETRACTOR)
        .selectExpr("order_id", "detraction_reason_nps AS ticked_reason")
    )
    published = _load_published_reasons(warehouse).selectExpr(
        "ord_order_id AS order_id", "reason AS published_reason"
    )
    return (
        selected_reasons.dropna()
        .distinct()
        .join(published.distinct(), "order_id")
        .groupBy("ticked_reason", "published_reason")
        .agg(F.count("*").alias("n_orders"))
        .withColumn("share", share_of_total("n_orders", "ticked_reason"))
    )


def _load_published_reasons(warehouse: Warehouse) -> DataFrame:
    """Load published rows with a non-null primary reason, renaming that column to ``reason``."""
    published = warehouse.read("reason_predictions")
    return published.withColumnRenamed("detraction_reason_1", "reason").filter(
        "reason IS NOT NULL"
    )
