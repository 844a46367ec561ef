"""Filtering, validating and deduplicating survey responses."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions.literals import typed_literal, lookup, timestamp_ntz_literal
from gripelens.functions.text import StopWords, normalise
from gripelens.operators.relational import (
    with_columns_no_pushdown,
    max_row_per_key,
    join_lookup,
    prefilter_for_join,
)

SiteRoutes = Mapping[str, str]

IS_BUYER = "rol = 'B'"
IS_BUYER_DETRACTOR = f"{IS_BUYER} AND nps = -1"
IS_DETRACTOR_COMMENT = f"{IS_BUYER_DETRACTOR} AND comments IS NOT NULL"
IS_NPS_ELIGIBLE = f"{IS_BUYER} AND end_date IS NOT NULL AND nps IN (-1, 0, 1)"

# A day is extracted this long after it ends, when most of its responses have arrived.
EXTRACTION_LAG = timedelta(days=3)


def route_of_site(site_routes: SiteRoutes) -> Column:
    """Return the route for each row's site, or null if the site is not mapped."""
    return lookup(site_routes, "site", "string")


def select_routed_responses(responses: DataFrame, site_routes: SiteRoutes) -> DataFrame:
    """Filter responses to the mapped sites and add a route column."""
    routable = responses.filter(F.col("site").isin(list(site_routes)))
    return routable.withColumn("route", route_of_site(site_routes))


def filter_detractor_comments(
    responses: DataFrame, site_routes: SiteRoutes
) -> DataFrame:
    """Return buyer detractor responses from the mapped sites that have a non-null comment."""
    return select_routed_responses(responses.filter(IS_DETRACTOR_COMMENT), site_routes)


def ended_by(day: date) -> Column:
    """Return a pushdown-friendly predicate for surveys completed on or before ``day``."""
    return F.col("end_date") < timestamp_ntz_literal(day + timedelta(days=1))


def ended_between(first_day: date, last_day: date) -> Column:
    """Return a predicate for surveys completed from ``first_day`` to ``last_day``, inclusive."""
    return (F.col("end_date") >= timestamp_ntz_literal(first_day)) & ended_by(last_day)


def min_site_value_per_order(
    responses: DataFrame, site_values: Mapping[str, str], name: str
) -> DataFrame:
    """Map each site through ``site_values`` and return the minimum value per ord_order_id."""
    # Aggregate integer ranks: min uses a hash aggregate for numbers but needs a sort for strings.
    values = sorted(set(site_values.values()))
    rank = lookup(
        {site: values.index(value) for site, value in site_values.items()},
        "site",
        "int",
    )
    return (
        responses.filter(
            F.col("site").isin(list(site_values)) & F.col("order_id").isNotNull()
        )
        .groupBy(F.col("order_id").alias("ord_order_id"))
        .agg(F.get(typed_literal(values, "array<string>"), F.min(rank)).alias(name))
    )


def published_orders(published: DataFrame) -> DataFrame:
    """Return the distinct non-null order_id values in the published table."""
    return published.selectExpr("ord_order_id AS order_id").dropna().distinct()


def filter_unpublished(responses: DataFrame, published: DataFrame) -> DataFrame:
    """Return responses whose order is not published, including those with a null order_id."""
    with_order = responses.filter("order_id IS NOT NULL")
    without_order = responses.filter("order_id IS NULL")
    return join_lookup(
        with_order, published_orders(published), ["order_id"], "anti"
    ).union(without_order)


def filter_recent_unpublished(responses: DataFrame, published: DataFrame) -> DataFrame:
    """Like ``filter_unpublished``, but for a batch much smaller than the published table."""
    return filter_unpublished(
        *prefilter_for_join(responses, "order_id", published, "ord_order_id")
    )


def with_publish_flag(responses: DataFrame, published: DataFrame) -> DataFrame:
    """Add is_published: whether the response's order occurs in the published table."""
    orders = published_orders(published).withColumn("is_published", F.lit(True))
    return join_lookup(responses, orders, ["order_id"], "left").fillna(
        {"is_published": False}
    )


def to_batch_schema(responses: DataFrame) -> DataFrame:
    """Project routed responses to the scoring job's input schema."""
    return responses.selectExpr(
        "route",
        "site",
        "buyer_id AS cust_id",
        "order_id",
        "CAST(end_date AS date) AS end_date",
        "nota_nps",
        "nps",
        "detraction_reason_nps AS detraction_reason",
        "comments",
        "survey_id",
    )


def with_normal_text(
    rows: DataFrame,
    stop_words: StopWords,
    text_column: str = "comments",
    route: str | None = None,
) -> DataFrame:
    """Add normal_text using the normalisation rules of ``route``, defaulting to each row's route."""
    normal_text = normalise(F.col(text_column), route or F.col("route"), stop_words)
    return with_columns_no_pushdown(rows, normal_text=normal_text)


def get_latest_responses(
    responses: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return the latest loaded row per survey, collapsing duplicates, redeliveries and corrections."""
    return max_row_per_key(responses, ["survey_id"], "loaded_at", count_as)


def select_leading_columns(responses: DataFrame, last_column: str) -> DataFrame:
    """Select the columns up to and including ``last_column``, plus loaded_at for deduplication.

    Deduplication breaks ties in column order, so pruning the later columns, including the
    comments, does not change the latest values of the selected ones.
    """
    return responses.select(
        *responses.columns[: responses.columns.index(last_column) + 1], "loaded_at"
    )


def validation_rules(site_routes: SiteRoutes) -> dict[str, Column]:
    """Return the violation condition for each data quality rule that downstream jobs rely on."""
    valid_score = "nota_nps BETWEEN 0 AND 10"
    valid_flag = "nps IN (-1, 0, 1)"
    expected_flag = (
        "CASE WHEN nota_nps <= 6 THEN -1 WHEN nota_nps <= 8 THEN 0 ELSE 1 END"
    )
    return {
        "unknown_site": route_of_site(site_routes).isNull(),
        "bad_rol": F.expr("(rol IN ('B', 'S')) IS NOT TRUE"),
        "missing_id": F.expr("buyer_id IS NULL OR order_id IS NULL"),
        "missing_end_date": F.expr("end_date IS NULL"),
        "bad_score": F.expr(f"({valid_score}) IS NOT TRUE"),
        "bad_flag": F.expr(f"({valid_flag}) IS NOT TRUE"),
        "flag_mismatch": F.expr(
            f"({valid_score} AND {valid_flag} AND nps != {expected_flag}) IS TRUE"
        ),
    }
