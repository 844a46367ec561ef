"""DuckDB reference queries for ``plans.evaluation``."""

from gripelens.plans import shared_sql as shared
from gripelens.plans.publishing_sql import WITH_NEW_SCORES

_EXAMPLES = shared.build_dataset_query(
    f"{shared.LABELLED_ES} UNION ALL {shared.LABELLED_PT}"
)
_WITH_SCORES = shared.scored(_EXAMPLES)

CLASS_SCORES = f"""{_WITH_SCORES}, names AS (
    SELECT route, label AS name FROM ranked UNION SELECT route, first_reason FROM ranked
), counts AS (
    SELECT route, name AS label, count(*) FILTER (ranked.label = name) AS support,
        count(*) FILTER (first_reason = name) AS n_predicted,
        count(*) FILTER (ranked.label = name AND first_reason = name) AS n_correct
    FROM names JOIN ranked USING (route) GROUP BY route, name
)
SELECT *, IF(n_predicted = 0, 0, n_correct / n_predicted) AS precision,
    IF(support = 0, 0, n_correct / support) AS recall,
    2 * n_correct / (support + n_predicted) AS f1,
    sum(support * f1) OVER own / sum(support) OVER own AS weighted_f1
FROM counts WINDOW own AS (PARTITION BY route)"""

CONFUSION_MATRIX = f"""{_WITH_SCORES}, answers (route, stage, label, answer) AS (
    SELECT route, 'model', label, first_reason FROM predicted
    UNION ALL SELECT route, 'rules', label, detraction_reason_1 FROM predicted
)
SELECT route, stage, label, answer AS predicted, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY route, stage, label) AS share
FROM answers GROUP BY route, stage, label, answer"""

GAP_SWEEP = f"""{_WITH_SCORES}, trials AS (
    SELECT *, unnest(range(0, 101, 5))::INTEGER AS limit_pct
    FROM ranked WHERE max_gap IS NOT NULL AND NOT is_outlier
)
SELECT route, first_reason, second_reason, limit_pct, count(*) FILTER (exchanged) AS n_exchanged,
    count(*) FILTER (exchanged AND label = second_reason) AS n_fixed,
    count(*) FILTER (exchanged AND label = first_reason) AS n_broken
FROM (SELECT *, gap <= limit_pct / 100 + 1e-9 AS exchanged FROM trials) GROUP BY ALL"""

CALIBRATION = f"""{_WITH_SCORES}, binned AS (
    SELECT route, least(floor(10 * first_prob + 1e-9), 9)::INTEGER AS bin, first_prob,
        (first_reason = label)::INTEGER AS hit
    FROM ranked
)
SELECT DISTINCT route, bin, count(*) OVER own AS n_rows, avg(first_prob) OVER own AS mean_prob,
    avg(hit) OVER own AS accuracy, cume_dist() OVER upward AS coverage_from_bin,
    avg(hit) OVER upward AS accuracy_from_bin
FROM binned
WINDOW own AS (PARTITION BY route, bin), upward AS (PARTITION BY route ORDER BY bin DESC)"""

REASON_TRANSITIONS = f"""{WITH_NEW_SCORES}
SELECT route, old_reason, detraction_reason_1 AS new_reason, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY route, old_reason) AS share
FROM predicted GROUP BY route, old_reason, new_reason"""
