"""DuckDB SQL equivalents of the queries in ``plans.monitoring``."""

from gripelens.plans.shared_sql import (
    DETRACTOR_COMMENTS,
    PUBLISHED_COLUMNS,
    UNPUBLISHED,
)

EXTRACTION_FUNNEL = f"""
SELECT coalesce(route, 'none') AS route, end_date::DATE AS response_day, count(*) AS n_rows,
    count(*) FILTER (rol = 'B') AS n_buyer,
    count(*) FILTER (rol = 'B' AND nps = -1) AS n_detractor,
    count(*) FILTER (rol = 'B' AND nps = -1 AND waits) AS n_unpublished,
    count(comments) FILTER (rol = 'B' AND nps = -1 AND waits) AS n_pending
FROM (SELECT *, {UNPUBLISHED} AS waits FROM survey_responses) LEFT JOIN site_routes USING (site)
GROUP BY ALL"""

PUBLISH_STATE = """
SELECT survey_id, site, order_id, year(end_date)::INTEGER AS response_year,
    'Q' || quarter(end_date) AS response_quarter, coalesce(ord_order_id, -1) AS order_dup,
    detraction_reason_1, aud_ins_dttm
FROM survey_responses AS r JOIN site_routes USING (site)
LEFT JOIN reason_predictions ON ord_order_id = order_id
WHERE rol = 'B' AND r.nps = -1"""

MISSED_DATE_RANGES = f"""
WITH missed AS (
    SELECT end_date::DATE AS day, count(*) AS n FROM ({DETRACTOR_COMMENTS})
    WHERE end_date < '2024-01-04'
        AND NOT EXISTS (FROM reason_predictions WHERE response_end_dt = end_date::DATE)
    GROUP BY ALL
), starts AS (SELECT day AS first_day FROM missed WHERE day - 1 NOT IN (SELECT day FROM missed))
SELECT first_day, max(day) AS last_day, count(*)::INTEGER AS n_days, sum(n)::BIGINT AS n_comments
FROM missed ASOF JOIN starts ON day >= first_day
GROUP BY first_day"""

LATE_COMMENTS = f"""
SELECT site, date_trunc('month', end_date)::DATE AS response_month, count(*) AS n_comments,
    count(*) FILTER (delay > 0) AS n_late, count(*) FILTER (delay > 0 AND waits) AS n_lost,
    n_late / n_comments AS late_share,
    max(delay // 3600000000) FILTER (delay > 0) AS max_hours_late
FROM (
    SELECT *, {UNPUBLISHED} AS waits,
        epoch_us(loaded_at) - epoch_us(end_date::DATE + INTERVAL 78 HOURS) AS delay
    FROM ({DETRACTOR_COMMENTS})
)
WHERE delay IS NOT NULL
GROUP BY site, response_month"""

RECONCILIATION = """
WITH detractors AS (FROM survey_responses WHERE rol = 'B' AND nps = -1)
SELECT response_month, status, count(*) AS n_rows, count(DISTINCT ord_order_id) AS n_orders
FROM (
    SELECT ord_order_id, date_trunc('month', response_end_dt)::DATE AS response_month, CASE
        WHEN ord_order_id IS NULL THEN 'no_order_id'
        WHEN NOT EXISTS (FROM survey_responses WHERE order_id = ord_order_id) THEN 'no_response'
        WHEN NOT EXISTS (FROM detractors WHERE order_id = ord_order_id) THEN 'not_detractor'
        WHEN NOT EXISTS (FROM detractors WHERE order_id = ord_order_id AND comments = comment)
            THEN 'text_differs'
        ELSE 'matched' END AS status
    FROM reason_predictions
)
GROUP BY ALL"""

_STAGED_CHECKS = {
    "ord_order_id": "{0} IS NOT NULL",
    "cus_cust_id": "{0} IS NOT NULL",
    "nps": "TRY_CAST({0} AS BIGINT) IS NOT NULL",
    **dict.fromkeys(
        ("detraction_reason_1_prob", "detraction_reason_2_prob"),
        r"{0} SIMILAR TO '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?' AND TRY_CAST({0} AS DOUBLE) <= 1",
    ),
    **dict.fromkeys(
        ("aud_ins_dttm", "aud_upd_dttm"),
        "strftime(TRY_CAST({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0}",
    ),
}
_FAILED_CHECK_EXPRS = ", ".join(
    f"IF({check.format(name)}, NULL, '{name}')"
    for name, check in _STAGED_CHECKS.items()
)

STAGED_OUTCOMES = f"""
SELECT IF(scored, IF(faults = '', 'appended', 'quarantined'), 'skipped') AS outcome,
    IF(scored, faults, '') AS bad_columns, count(*) AS n_rows
FROM (
    SELECT detraction_reason_1_prob != '' AND detraction_reason_2_prob != '' AS scored,
        concat_ws(', ', {_FAILED_CHECK_EXPRS}) AS faults
    FROM staged_scores
)
GROUP BY ALL"""

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (
            {name} IS NULL OR typeof({name}) = 'DOUBLE' AND isnan(TRY_CAST({name} AS DOUBLE))
        ) AS n_missing,
        count(*) FILTER ({name}::VARCHAR = '') AS n_empty
    FROM staged_scores""" for name in PUBLISHED_COLUMNS.split(", "))
