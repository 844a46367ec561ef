"""DuckDB SQL equivalents of the queries in ``plans.satisfaction``."""

from gripelens.plans.shared_sql import CURRENT_RESPONSES

NPS_ELIGIBLE_SURVEYS = f"""
SELECT * FROM ({CURRENT_RESPONSES}) JOIN site_routes USING (site)
WHERE rol = 'B' AND end_date IS NOT NULL AND nps IN (-1, 0, 1)"""

QUARTERLY_NPS = f"""
SELECT site, year(end_date)::INTEGER AS response_year, 'Q' || quarter(end_date) AS response_quarter,
    count(*) FILTER (nps = -1) AS n_detractors, count(*) FILTER (nps = 0) AS n_passives,
    count(*) FILTER (nps = 1) AS n_promoters,
    100 * (n_promoters - n_detractors) / count(*) AS nps_score,
    avg(nota_nps) FILTER (nota_nps BETWEEN 0 AND 10) AS mean_score
FROM ({NPS_ELIGIBLE_SURVEYS})
GROUP BY site, response_year, response_quarter"""

REPEAT_DETRACTORS = f"""
SELECT buyer_id, count(*) AS n_surveys, count(DISTINCT order_id) AS n_orders,
    min(end_date) AS first_at, max(end_date) AS last_at,
    count(*) FILTER (end_date <= previous + INTERVAL 720 HOURS) AS n_quick_returns,
    last(detraction_reason_nps ORDER BY end_date, survey_id)
        FILTER (detraction_reason_nps IS NOT NULL) AS last_ticked_reason
FROM (
    SELECT *, lag(end_date) OVER (PARTITION BY buyer_id ORDER BY end_date, survey_id) AS previous
    FROM ({CURRENT_RESPONSES})
    WHERE rol = 'B' AND nps = -1 AND buyer_id IS NOT NULL AND end_date IS NOT NULL
)
GROUP BY buyer_id HAVING count(*) >= 2"""
