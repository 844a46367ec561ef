"""Converting scored rows to the published schema, and computing updates to the published table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions.affect import (
    AFFECT_COLUMNS,
    NOT_SCORED_DEFAULTS,
    fill_affect_nulls,
)
from gripelens.functions.literals import timestamp_ntz_literal
from gripelens.functions.reasons import IS_STOCK_PHRASE, REASON_COLUMNS
from gripelens.operators.relational import max_row_per_key, join_lookup
from gripelens.operators.responses import SiteRoutes, min_site_value_per_order
from gripelens.sources.schemas import PUBLISHED

INTERFACE = "reason_classifier"

ORDER_KEY = ["ord_order_id"]
RESPONSE_KEY = ["ord_order_id", "cus_cust_id", "nps", "comment", "response_end_dt"]

# The three outcomes of a scored row. Only outliers have a null second probability.
IS_OUTLIER = "detraction_reason_2_prob IS NULL"
_HAS_IDS = "ord_order_id IS NOT NULL AND cus_cust_id IS NOT NULL AND nps IS NOT NULL"
IS_PUBLISHABLE = f"NOT {IS_OUTLIER} AND {_HAS_IDS}"
IS_UNIDENTIFIED = f"NOT {IS_OUTLIER} AND NOT ({_HAS_IDS})"

IS_SCORABLE = "route IS NOT NULL AND comment IS NOT NULL"

_PROBABILITY_COLUMNS = ("detraction_reason_1_prob", "detraction_reason_2_prob")
_AUDIT_TIME_COLUMNS = ("aud_ins_dttm", "aud_upd_dttm")
_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The condition each staged column must meet to be cast to its published type.
_CONVERSION_CHECKS = {
    "ord_order_id": "ord_order_id IS NOT NULL",
    "cus_cust_id": "cus_cust_id IS NOT NULL",
    "nps": f"nps >= {-(2**63)}D AND nps < {2**63}D",
    **{
        name: f"{name} RLIKE r'{_NUMBER_PATTERN}' AND try_cast({name} AS double) <= 1"
        for name in _PROBABILITY_COLUMNS
    },
    **{
        name: f"{name} RLIKE r'{_TIMESTAMP_PATTERN}' AND try_cast({name} AS timestamp_ntz) IS NOT NULL"
        for name in _AUDIT_TIME_COLUMNS
    },
}
HAS_PROBABILITIES = " AND ".join(f"{name} != ''" for name in _PROBABILITY_COLUMNS)
BAD_COLUMNS = "array_compact(array({}))".format(
    ", ".join(
        f"IF({check}, NULL, '{name}')" for name, check in _CONVERSION_CHECKS.items()
    )
)


def audit_time(run_time: datetime) -> Column:
    """Return the run time as an audit timestamp literal, truncated to the second."""
    return timestamp_ntz_literal(run_time.replace(microsecond=0))


def to_published_schema(scored: DataFrame, run_time: datetime, *keep: str) -> DataFrame:
    """Project scored batch rows to the 17 published columns, followed by the ``keep`` columns."""
    has_affect = set(AFFECT_COLUMNS) <= set(scored.columns)
    affect = (
        fill_affect_nulls()
        if has_affect
        else {n: F.lit(v) for n, v in NOT_SCORED_DEFAULTS.items()}
    )
    columns = {
        "ord_order_id": F.col("order_id"),
        "cus_cust_id": F.col("cust_id"),
        "nps": F.col("nota_nps"),
        "comment": F.col("comments"),
        "response_end_dt": F.col("end_date"),
        **affect,
        "aud_from_interface": F.lit(INTERFACE),
        **dict.fromkeys(_AUDIT_TIME_COLUMNS, audit_time(run_time)),
        "aud_transaction_id": F.expr("0L"),
    }
    return scored.withColumns(columns).selectExpr(*PUBLISHED.names, *keep)


def convert_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast staged rows to the published types and fill affect nulls, returning (valid, rejected).

    Rows missing either probability are outliers and are excluded from both results. Rejected rows
    keep their raw values, and bad_columns lists the columns that failed validation.
    """
    scored = staged.filter(HAS_PROBABILITIES)
    is_valid = " AND ".join(_CONVERSION_CHECKS.values())
    casts = {
        name: F.col(name).try_cast(PUBLISHED[name].dataType)
        for name in _CONVERSION_CHECKS
    }
    rejected = scored.filter(f"({is_valid}) IS NOT TRUE")
    return (
        scored.filter(is_valid).withColumns({**casts, **fill_affect_nulls()}),
        rejected.selectExpr("*", f"{BAD_COLUMNS} AS bad_columns"),
    )


def get_latest_per_order(rows: DataFrame) -> DataFrame:
    """Return the most recently updated row for each order."""
    return max_row_per_key(rows, ORDER_KEY, "aud_upd_dttm")


def new_orders(rows: DataFrame, published: DataFrame) -> DataFrame:
    """Return the rows whose order is not in the published table."""
    return join_lookup(
        rows, published.select(*ORDER_KEY).dropna().distinct(), ORDER_KEY, "left_anti"
    )


def upsert_published(published: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into the published rows: update where it is newer, and insert new orders.

    ``source`` must have one row per order. Updated rows keep their insert time and response columns.
    """
    update_columns = (*REASON_COLUMNS, *AFFECT_COLUMNS, "aud_upd_dttm")
    updates = source.select(*ORDER_KEY, F.struct(*update_columns).alias("new"))
    is_newer = (
        "new IS NOT NULL AND (aud_upd_dttm IS NULL OR aud_upd_dttm < new.aud_upd_dttm)"
    )
    updated = _update(
        join_lookup(published, updates, ORDER_KEY, "left"),
        F.expr(is_newer),
        {name: F.col(f"new.{name}") for name in update_columns},
    )
    return updated.unionByName(new_orders(source, published))


def with_order_route(
    published: DataFrame, responses: DataFrame, site_routes: SiteRoutes
) -> DataFrame:
    """Add the route of each row's order: null if unknown, the first by name if it has several."""
    return join_lookup(
        published,
        min_site_value_per_order(responses, site_routes, "route"),
        ORDER_KEY,
        "left",
    )


def nest_old_reasons(published: DataFrame) -> DataFrame:
    """Move the four reason columns into a struct named old, in preparation for rescoring."""
    return published.withColumn("old", F.struct(*REASON_COLUMNS)).drop(*REASON_COLUMNS)


def apply_new_reasons(scored: DataFrame, run_time: datetime) -> DataFrame:
    """Return published rows with their new reasons. Outliers and unscorable rows keep the old ones."""
    keep_old_reasons = F.expr(f"NOT ({IS_SCORABLE}) OR {IS_STOCK_PHRASE}")
    updated_at = F.when(keep_old_reasons, F.col("aud_upd_dttm")).otherwise(
        audit_time(run_time)
    )
    old_reasons = {name: F.col(f"old.{name}") for name in REASON_COLUMNS}
    return _update(
        scored.withColumn("aud_upd_dttm", updated_at), keep_old_reasons, old_reasons
    )


def fill_affect(
    published: DataFrame, responses: DataFrame, affect: DataFrame, run_time: datetime
) -> DataFrame:
    """Backfill missing affect with the latest prediction for the same order and comment."""
    join_keys = ["ord_order_id", "comment"]
    comments = responses.selectExpr(
        "survey_id", "order_id AS ord_order_id", "comments AS comment"
    )
    latest_affect = (
        join_lookup(comments.dropna(), affect, ["survey_id"], "inner")
        .withColumns(fill_affect_nulls())
        .groupBy(*join_keys)
        .agg(F.max(F.struct("scored_at", "survey_id", *AFFECT_COLUMNS)).alias("new"))
    )
    values = {name: F.col(f"new.{name}") for name in AFFECT_COLUMNS}
    is_missing_affect = "sentiment = '' AND negative_emotion = ''"
    backfilled = _update(
        join_lookup(
            published.filter(is_missing_affect), latest_affect, join_keys, "left"
        ),
        F.col("new").isNotNull(),
        {**values, "aud_upd_dttm": audit_time(run_time)},
    )
    return backfilled.unionByName(
        published.filter(f"({is_missing_affect}) IS NOT TRUE")
    )


def deduplicate_publications(published: DataFrame) -> DataFrame:
    """Keep the earliest inserted row for each response, with its total row count as n_copies."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - aud_ins_dttm")
    return max_row_per_key(published, RESPONSE_KEY, age, count_as="n_copies")


def find_duplicate_publications(
    published: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return the rows dropped by ``deduplicate_publications``. Both inputs need a unique row_id."""
    # Wrap the key in a struct to make the join null-safe.
    response_key = F.struct(*RESPONSE_KEY).alias("response")
    duplicate_keys = deduplicated.filter("n_copies > 1").select(
        response_key, F.col("row_id").alias("kept_id")
    )
    copies = published.select("*", response_key).join(duplicate_keys, "response")
    return copies.filter("row_id != kept_id").select(*PUBLISHED.names)


def _update(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return rows.withColumns(updates).selectExpr(*PUBLISHED.names)
