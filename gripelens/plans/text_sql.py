"""DuckDB reference queries for ``plans.text``."""

from gripelens.plans import shared_sql as shared

_COMMENTS = shared.build_normalised_query(shared.ROUTED_COMMENTS)

CLEAN_COMMENTS = f"SELECT survey_id, route, clean_text FROM ({_COMMENTS})"
NORMALISED_COMMENTS = f"SELECT survey_id, route, normal_text FROM ({_COMMENTS})"

STEM_DICTIONARY = f"""
WITH words AS MATERIALIZED (
    SELECT word, count(*) AS n_occurrences
    FROM (
        SELECT unnest(regexp_extract_all(clean_text, '[a-z_]+')) AS word
        FROM ({CLEAN_COMMENTS}) WHERE route = 'es'
    )
    GROUP BY word
)
SELECT word, stem, n_occurrences, count(*) OVER (PARTITION BY stem) AS n_forms
FROM words JOIN ({shared.build_stems_query("SELECT word FROM words")}) USING (word)"""

STOCK_PHRASE_COMMENTS = f"""
SELECT survey_id, site, order_id, comments, normal_text
FROM ({shared.build_normalised_query(shared.DETRACTOR_COMMENTS)})
WHERE normal_text IN {shared.STOCK_PHRASES}"""
