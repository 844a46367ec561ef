"""DuckDB SQL equivalents of the queries in ``plans.publishing``."""

from gripelens.plans import shared_sql as shared
from gripelens.plans.affect_sql import LATEST_AFFECT
from gripelens.plans.shared_sql import PUBLISHED_COLUMNS, RUN_TIME, build_order_by_desc

PENDING_COMMENTS = f"{shared.DETRACTOR_COMMENTS} AND {shared.UNPUBLISHED}"

_REASON_COLUMNS = PUBLISHED_COLUMNS.split(", ")[5:9]
_AFFECT_COLUMNS = PUBLISHED_COLUMNS.split(", ")[9:13]
_NO_AFFECT = """'' AS sentiment, 1::DOUBLE AS sentiment_prob,
    '' AS negative_emotion, 1::DOUBLE AS negative_emotion_prob"""
_FILLED_AFFECT = """coalesce(sentiment, 'No sentiment') AS sentiment,
    coalesce(sentiment_prob, 1) AS sentiment_prob,
    coalesce(negative_emotion, 'No emotion') AS negative_emotion,
    coalesce(negative_emotion_prob, 1) AS negative_emotion_prob"""
_EARLIEST_DAY = (
    "QUALIFY response_end_dt = min(response_end_dt) OVER (PARTITION BY ord_order_id)"
)


def build_append_query(
    comments_sql: str, affect: str = _NO_AFFECT, run_time: str = RUN_TIME
) -> str:
    """Build a query for the rows appended by scoring and publishing the given detractor comments."""
    return f"""{shared.scored(shared.build_normalised_query(comments_sql))}
    SELECT order_id AS ord_order_id, buyer_id AS cus_cust_id, nota_nps AS nps, comments AS comment,
        end_date::DATE AS response_end_dt, {", ".join(_REASON_COLUMNS)}, {affect},
        'reason_classifier' AS aud_from_interface, {run_time} AS aud_ins_dttm,
        {run_time} AS aud_upd_dttm, 0::BIGINT AS aud_transaction_id
    FROM predicted
    WHERE NOT is_outlier AND order_id IS NOT NULL AND buyer_id IS NOT NULL AND nota_nps IS NOT NULL
    """


def _conditional_update_exprs(condition: str, columns: list[str]) -> str:
    return ", ".join(
        f"IF({condition}, new.{name}, old.{name}) AS {name}" for name in columns
    )


DAILY_APPEND = build_append_query(
    f"{PENDING_COMMENTS} AND end_date::DATE = '2024-01-03'"
)

APPEND_WITH_AFFECT = build_append_query(
    f"""SELECT * FROM ({shared.DETRACTOR_COMMENTS}) LEFT JOIN ({LATEST_AFFECT}) USING (survey_id)
    WHERE route = 'pt' AND end_date::DATE = '2024-01-03'""",
    affect=_FILLED_AFFECT,
)

WEEK_OF_APPENDS = (
    build_append_query(
        f"{PENDING_COMMENTS} AND end_date::DATE BETWEEN '2023-12-28' AND '2024-01-03'",
        run_time="end_date::DATE + INTERVAL 78 HOURS",
    )
    + _EARLIEST_DAY
)

BACKFILL = (
    build_append_query(f"{PENDING_COMMENTS} AND end_date::DATE <= '2024-01-03'")
    + _EARLIEST_DAY
)

CONVERTED_STAGED = rf"""
SELECT * REPLACE (
    trunc(nps)::BIGINT AS nps,
    detraction_reason_1_prob::DOUBLE AS detraction_reason_1_prob,
    detraction_reason_2_prob::DOUBLE AS detraction_reason_2_prob,
    aud_ins_dttm::TIMESTAMP AS aud_ins_dttm, aud_upd_dttm::TIMESTAMP AS aud_upd_dttm,
    {_FILLED_AFFECT})
FROM staged_scores
WHERE ord_order_id IS NOT NULL AND cus_cust_id IS NOT NULL AND TRY_CAST(nps AS BIGINT) IS NOT NULL
    AND regexp_full_match(COLUMNS('reason_._prob'), '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND TRY_CAST(COLUMNS('reason_._prob') AS DOUBLE) <= 1
    AND strftime(TRY_CAST(COLUMNS('_dttm') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = COLUMNS('_dttm')"""

LATEST_STAGED = f"""
SELECT * FROM ({CONVERTED_STAGED})
QUALIFY row_number() OVER (
    PARTITION BY ord_order_id ORDER BY {build_order_by_desc("aud_upd_dttm, " + PUBLISHED_COLUMNS)}
) = 1"""

NEW_ORDERS = (
    f"SELECT * FROM ({LATEST_STAGED}) ANTI JOIN reason_predictions USING (ord_order_id)"
)

_IS_NEWER = "new.aud_upd_dttm > coalesce(old.aud_upd_dttm, '-infinity')"


def _build_upsert_query(target_sql: str) -> str:
    return f"""WITH target AS ({target_sql}), source AS ({LATEST_STAGED})
    SELECT old.* REPLACE ({_conditional_update_exprs(_IS_NEWER, [*_REASON_COLUMNS, *_AFFECT_COLUMNS, "aud_upd_dttm"])})
    FROM target AS old LEFT JOIN source AS new USING (ord_order_id)
    UNION ALL SELECT * FROM source ANTI JOIN target USING (ord_order_id)"""


MERGED_TABLE = _build_upsert_query("FROM reason_predictions")

APPENDED_AND_MERGED_TABLE = _build_upsert_query(
    f"FROM reason_predictions UNION ALL FROM ({DAILY_APPEND})"
)

# WITH clause that rescores the published comments that have a route.
WITH_NEW_SCORES = shared.scored(shared.build_normalised_query("""
        SELECT ord_order_id, route, comment AS comments, detraction_reason_1 AS old_reason
        FROM reason_predictions JOIN (
            SELECT order_id, IF(bool_or(route = 'es'), 'es', 'pt') AS route
            FROM survey_responses JOIN site_routes USING (site) GROUP BY order_id
        ) ON order_id = ord_order_id
        WHERE comment IS NOT NULL"""))

RESCORED_TABLE = f"""{WITH_NEW_SCORES}
SELECT old.* REPLACE (
    {_conditional_update_exprs("NOT is_outlier", _REASON_COLUMNS)},
    IF(NOT is_outlier, {RUN_TIME}, aud_upd_dttm) AS aud_upd_dttm)
FROM reason_predictions AS old
LEFT JOIN (SELECT DISTINCT ON (ord_order_id, comments) * FROM predicted) AS new
    ON new.ord_order_id = old.ord_order_id AND comments = comment"""

FIRST_PUBLICATIONS = f"""
SELECT *, count(*) OVER copies AS n_copies FROM reason_predictions
WINDOW copies AS (PARTITION BY ord_order_id, cus_cust_id, nps, comment, response_end_dt)
QUALIFY row_number() OVER (
    copies ORDER BY aud_ins_dttm NULLS LAST, {build_order_by_desc(PUBLISHED_COLUMNS)}) = 1"""

PUBLISHED_ROWS = "SELECT * FROM reason_predictions"
