"""DuckDB reference queries for ``plans.etl``."""

from gripelens.plans import shared_sql as shared

_BATCH = f"""
SELECT site, buyer_id AS cust_id, order_id, end_date::DATE AS end_date, nota_nps, nps,
    detraction_reason_nps AS detraction_reason, comments, survey_id
FROM ({shared.DETRACTOR_COMMENTS}) WHERE {shared.UNPUBLISHED}"""

DAILY_BATCH_ES = f"{_BATCH} AND route = 'es' AND end_date::DATE = '2024-01-03'"
DAILY_BATCH_PT = f"{_BATCH} AND route = 'pt' AND end_date::DATE = '2024-01-03'"

_DATASET_COLUMNS = "example_id, comments, label, y, normal_text"
TRAINING_DATASET_ES = (
    f"SELECT {_DATASET_COLUMNS} FROM ({shared.build_dataset_query(shared.LABELLED_ES)})"
)
TRAINING_DATASET_PT = (
    f"SELECT {_DATASET_COLUMNS} FROM ({shared.build_dataset_query(shared.LABELLED_PT)})"
)

EXPECTED_REQUEST_OUTCOMES = f"""
WITH requests (request_no, etl_step, site, run_date, n) AS (
    SELECT 1, 'ETL_DATA', 'MLA', DATE '2024-01-06', count(*) FROM ({TRAINING_DATASET_ES})
    UNION ALL SELECT 2, 'ETL_DATA', 'MLB', DATE '2024-01-06', count(*) FROM ({TRAINING_DATASET_PT})
    UNION ALL SELECT 3, 'BATCH_DATA', 'MLA', DATE '2024-01-06', count(*) FROM ({DAILY_BATCH_ES})
    UNION ALL SELECT 4, 'BATCH_DATA', 'MLB', DATE '2024-01-06', count(*) FROM ({DAILY_BATCH_PT})
    UNION ALL SELECT 5, 'BATCH_DATA', 'MLA', DATE '2022-01-06', count(*)
        FROM ({_BATCH} AND route = 'es' AND end_date::DATE = '2022-01-03')
    UNION ALL SELECT 6, 'batch_data', 'MLA', DATE '2024-01-06', NULL
)
SELECT * EXCLUDE (n),
    CASE WHEN n IS NULL THEN 'invalid_step' WHEN n = 0 THEN 'empty' ELSE 'stored' END AS status,
    nullif(n, 0) AS n_rows
FROM requests"""

RULE_VIOLATIONS = """
WITH checked AS (
    SELECT list_filter([
        IF(route IS NULL, 'unknown_site', NULL),
        IF(rol IN ('B', 'S'), NULL, 'bad_rol'),
        IF(buyer_id IS NULL OR order_id IS NULL, 'missing_id', NULL),
        IF(end_date IS NULL, 'missing_end_date', NULL),
        IF(nota_nps BETWEEN 0 AND 10, NULL, 'bad_score'),
        IF(nps IN (-1, 0, 1), NULL, 'bad_flag'),
        IF(nota_nps BETWEEN 0 AND 6 AND nps IN (0, 1) OR nota_nps IN (7, 8) AND nps IN (-1, 1)
            OR nota_nps IN (9, 10) AND nps IN (-1, 0), 'flag_mismatch', NULL)
    ], lambda name: name IS NOT NULL) AS broken
    FROM survey_responses LEFT JOIN site_routes USING (site)
), outcomes AS (SELECT unnest(IF(broken = [], ['valid'], broken)) AS outcome FROM checked)
SELECT rule_name, count(outcome) AS n_rows,
    n_rows / nullif((SELECT count(*) FROM survey_responses), 0) AS share
FROM unnest(['unknown_site', 'bad_rol', 'missing_id', 'missing_end_date', 'bad_score', 'bad_flag',
    'flag_mismatch', 'valid']) AS rules (rule_name)
LEFT JOIN outcomes ON outcome = rule_name
GROUP BY rule_name"""

CURRENT_RESPONSES = shared.CURRENT_RESPONSES

RESPONSES_PER_DAY = """
SELECT end_date::DATE AS response_day, count(*) AS n_rows,
    count(*) FILTER (loaded_at IS NULL OR loaded_at >= '2024-01-01') AS n_new,
    count(DISTINCT survey_id) AS n_surveys, count(comments) AS n_comments
FROM survey_responses GROUP BY ALL"""
