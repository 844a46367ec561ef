"""DuckDB reference queries for ``plans.scoring``."""

from gripelens.plans import shared_sql as shared

_COMPLAINTS = shared.build_normalised_query(shared.DETRACTOR_COMMENTS)
_WITH_SCORES = shared.scored(_COMPLAINTS)

CLASS_PROBABILITIES = f"""{_WITH_SCORES}
SELECT survey_id, route, y, reason AS label, margin, probability
FROM texts JOIN classes USING (text_no)"""

TOP_TWO = f"""{_WITH_SCORES}
SELECT survey_id, route, first_reason, first_prob, second_reason, second_prob, gap FROM ranked"""

DISTINCT_TOP_TWO = f"""{_WITH_SCORES}
SELECT survey_id, route, first_reason, first_prob, reason AS second_reason, second_prob, gap
FROM ranked JOIN classes USING (text_no) WHERE y != first_y
QUALIFY row_number() OVER (PARTITION BY text_no ORDER BY probability DESC, y) = 1"""

PREDICTED_REASONS = f"""{_WITH_SCORES}
SELECT survey_id, route, detraction_reason_1, detraction_reason_1_prob, detraction_reason_2,
    detraction_reason_2_prob
FROM predicted"""

RULE_HITS = f"""{_WITH_SCORES}
SELECT route, date_trunc('month', end_date)::DATE AS response_month, first_reason, second_reason,
    count(*) AS n_comments, count(*) FILTER (gap <= max_gap) AS n_exchanged, avg(gap) AS mean_gap
FROM ranked WHERE max_gap IS NOT NULL AND NOT is_outlier GROUP BY ALL"""

TOP_CONTRIBUTING_TERMS = f"""{_WITH_SCORES}, contributions AS (
    SELECT text_no, survey_id, route, first_reason, term,
        round(value * weights[first_y + 1], 9) AS contribution
    FROM ranked JOIN known USING (text_no)
)
SELECT survey_id, route, first_reason,
    (row_number() OVER (
        PARTITION BY text_no ORDER BY contribution DESC, term))::INTEGER AS position,
    term, contribution
FROM contributions WHERE contribution > 0 QUALIFY position <= 3"""

VOCABULARY_COVERAGE = f"""
WITH known AS (
    SELECT route, list(term) AS terms FROM model_terms WHERE term NOT LIKE '% %' GROUP BY route
), comments AS (
    SELECT route, date_trunc('month', end_date)::DATE AS response_month,
        regexp_extract_all(normal_text, '[a-z_]{{2,}}') AS tokens,
        list_filter(tokens, lambda token: NOT list_contains(coalesce(terms, []), token)) AS missing
    FROM ({_COMPLAINTS}) LEFT JOIN known USING (route)
)
SELECT route, response_month, count(*) AS n_comments, sum(len(tokens))::BIGINT AS n_tokens,
    sum(len(missing))::BIGINT AS n_unknown,
    len(list_distinct(flatten(list(missing)))) AS n_unknown_distinct,
    count(*) FILTER (len(missing) = len(tokens)) AS n_blind,
    n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM comments GROUP BY route, response_month"""

MODEL_WEIGHTS = """
SELECT route, term, y, label, idf, weights[y + 1] AS weight, intercept
FROM model_terms JOIN model_classes USING (route)"""
