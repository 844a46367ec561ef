"""DuckDB reference queries for ``plans.streams``, after all input has been processed."""

from gripelens.plans.publishing_sql import (
    LATEST_STAGED,
    PENDING_COMMENTS,
    build_append_query,
)
from gripelens.plans.satisfaction_sql import NPS_ELIGIBLE_SURVEYS

DISTINCT_PENDING = f"""
SELECT DISTINCT route, site, buyer_id AS cust_id, order_id, end_date::DATE AS end_date, nota_nps,
    nps, detraction_reason_nps AS detraction_reason, comments, survey_id
FROM ({PENDING_COMMENTS} AND end_date IS NOT NULL)"""

DISTINCT_APPENDS = build_append_query(
    f"""SELECT DISTINCT route, order_id, buyer_id, nota_nps, comments, end_date::DATE AS end_date
    FROM ({PENDING_COMMENTS} AND end_date IS NOT NULL)"""
)

CURRENT_SCORES = LATEST_STAGED

DAILY_NPS = f"""
SELECT site, end_date::DATE AS response_day, count(*) AS n_surveys,
    count(*) FILTER (nps = -1) AS n_detractors, count(*) FILTER (nps = 1) AS n_promoters,
    100 * (n_promoters - n_detractors) / n_surveys AS nps_score
FROM ({NPS_ELIGIBLE_SURVEYS}) GROUP BY site, response_day"""

REASON_WINDOWS = """
SELECT response_end_dt - age AS window_start, detraction_reason_1 AS reason,
    response_end_dt - age + 7 AS window_end, count(*) AS n_rows,
    avg(detraction_reason_1_prob) FILTER (detraction_reason_1_prob BETWEEN 0 AND 1) AS mean_prob
FROM (SELECT *, unnest(range(7))::INTEGER AS age FROM reason_predictions)
WHERE response_end_dt IS NOT NULL AND detraction_reason_1 IS NOT NULL
GROUP BY ALL"""

AFFECT_MATCHES = """
SELECT DISTINCT survey_id, loaded_at, scored_at, a.sentiment.output AS sentiment,
    IF(emotion.output IN ('others', 'joy'), NULL, emotion.output) AS negative_emotion
FROM survey_responses JOIN affect_scores AS a USING (survey_id)
WHERE rol = 'B' AND nps = -1 AND comments IS NOT NULL
    AND scored_at BETWEEN loaded_at AND loaded_at + INTERVAL 24 HOURS"""
