"""DuckDB SQL equivalents of the queries in ``plans.reports``."""

_REASONS = """(
    SELECT *, detraction_reason_1 AS reason FROM reason_predictions
    WHERE detraction_reason_1 IS NOT NULL)"""

REASON_RANKING = f"""
SELECT reason, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
    (row_number() OVER (ORDER BY n_rows DESC, reason))::INTEGER AS position
FROM {_REASONS} GROUP BY reason"""

NEWEST_COMMENTS = f"""
SELECT reason,
    (row_number() OVER (
        PARTITION BY reason ORDER BY response_end_dt DESC, ord_order_id DESC, comment
    ))::INTEGER AS position,
    response_end_dt, ord_order_id, comment
FROM (SELECT DISTINCT reason, response_end_dt, ord_order_id, comment FROM {_REASONS})
WHERE COLUMNS(*) IS NOT NULL
QUALIFY position <= 5"""

QUARTERLY_SHARES = f"""
WITH counts AS (
    SELECT site, quarter, reason, count(DISTINCT ord_order_id) AS n_orders
    FROM (
        SELECT ord_order_id, reason, date_trunc('quarter', response_end_dt) AS quarter,
            coalesce((
                SELECT min(site) FROM survey_responses JOIN site_routes USING (site)
                WHERE order_id = ord_order_id), 'unknown') AS site
        FROM {_REASONS} WHERE ord_order_id IS NOT NULL AND response_end_dt IS NOT NULL
    )
    GROUP BY ALL
), shares AS (
    SELECT *, n_orders / sum(n_orders) OVER (PARTITION BY site, quarter) AS share FROM counts
)
SELECT site, year(quarter)::INTEGER AS response_year, 'Q' || quarter(quarter) AS response_quarter,
    reason, n_orders, share,
    (SELECT sum(IF(old.reason = now.reason, old.share, 0)) FROM shares AS old
        WHERE old.site = now.site AND old.quarter = now.quarter - INTERVAL 3 MONTHS
    ) AS previous_share
FROM shares AS now"""

COMPLAINT_RATES = f"""
WITH orders AS (
    SELECT *, count(*) OVER (PARTITION BY site, shipping_seller) AS n_surveyed_orders
    FROM (
        SELECT DISTINCT site, shipping_seller, order_id
        FROM survey_responses JOIN site_routes USING (site) WHERE rol = 'B' AND order_id IS NOT NULL
    )
)
SELECT site, shipping_seller, reason, count(DISTINCT order_id) AS n_orders, n_surveyed_orders,
    n_orders / n_surveyed_orders AS rate
FROM orders JOIN {_REASONS} ON ord_order_id = order_id
GROUP BY site, shipping_seller, reason, n_surveyed_orders"""

AFFECT_SHARES = f"""
SELECT reason, sentiment, negative_emotion, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY reason) AS share,
    avg(negative_emotion_prob) FILTER (
        negative_emotion_prob BETWEEN 0 AND 1 AND negative_emotion != 'No emotion'
    ) AS mean_emotion_prob
FROM (
    SELECT reason, negative_emotion_prob, coalesce(sentiment, 'No sentiment') AS sentiment,
        coalesce(negative_emotion, 'No emotion') AS negative_emotion
    FROM {_REASONS}
)
WHERE sentiment != '' AND negative_emotion != ''
GROUP BY reason, sentiment, negative_emotion"""

DAILY_TREND = f"""
WITH daily AS (
    SELECT response_end_dt, reason, count(DISTINCT ord_order_id) AS n_orders FROM {_REASONS}
    WHERE ord_order_id IS NOT NULL AND response_end_dt IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, n_orders / sum(n_orders) OVER (PARTITION BY response_end_dt) AS share,
        (SELECT sum(IF(old.reason = now.reason, old.n_orders, 0)) / sum(old.n_orders)
            FROM daily AS old WHERE now.response_end_dt - old.response_end_dt BETWEEN 1 AND 28
        ) AS baseline_share
    FROM daily AS now
)
SELECT *, share / nullif(baseline_share, 0) AS lift FROM shares"""

SELECTED_VS_PUBLISHED_REASONS = f"""
SELECT detraction_reason_nps AS ticked_reason, reason AS published_reason,
    count(DISTINCT order_id) AS n_orders,
    n_orders / sum(n_orders) OVER (PARTITION BY ticked_reason) AS share
FROM survey_responses AS r JOIN {_REASONS} ON ord_order_id = order_id
WHERE rol = 'B' AND r.nps = -1 AND detraction_reason_nps IS NOT NULL
GROUP BY ticked_reason, published_reason"""
