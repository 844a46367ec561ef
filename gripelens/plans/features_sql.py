"""DuckDB reference queries for ``plans.features``."""

from gripelens.plans import shared_sql as shared

LABEL_CODES = f"""
SELECT route, label, (row_number() OVER (PARTITION BY route ORDER BY label) - 1)::INTEGER AS y,
    count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY route) AS share
FROM ({shared.LABELLED_ES} UNION ALL {shared.LABELLED_PT})
GROUP BY route, label"""

# Shared CTEs for the Spanish corpus, from the train/test split through to the TF-IDF values.
WITH_FEATURES = f"""
WITH dataset AS MATERIALIZED ({shared.build_dataset_query(shared.LABELLED_ES)}),
sizes AS (
    SELECT label, count(*) AS c, sum(c) OVER () AS n, (3 * sum(c) OVER () + 9) // 10 AS t
    FROM dataset GROUP BY label
), places AS (
    SELECT label, t * c // n + (
        row_number() OVER (ORDER BY t * c % n DESC, label) <= t - sum(t * c // n) OVER ()
    )::INTEGER AS n_places
    FROM sizes
), examples AS MATERIALIZED (
    SELECT example_id, label, normal_text, IF(row_number() OVER (
        PARTITION BY label ORDER BY md5(example_id || ':123'), example_id
    ) <= n_places, 'test', 'train') AS split
    FROM dataset JOIN places USING (label)
), counts AS MATERIALIZED ({shared.build_term_counts_query("examples", "example_id, label, split")}),
vocabulary AS (
    SELECT term, count(*) AS df,
        ln((1 + (SELECT count(*) FROM examples WHERE split = 'train')) / (1 + df)) + 1 AS idf
    FROM counts WHERE split = 'train' GROUP BY term
), entries AS (
    SELECT example_id, label, term, split,
        tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY example_id)) AS value
    FROM counts JOIN vocabulary USING (term)
)"""

_SELECT_INDEXED_TERMS = (
    "SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf"
)

SPLIT = f"{WITH_FEATURES} SELECT example_id, label, split FROM examples"
TERM_COUNTS = f"{WITH_FEATURES} SELECT example_id, term, n_words, tf FROM counts"
VOCABULARY = f"{WITH_FEATURES} {_SELECT_INDEXED_TERMS} FROM vocabulary"
TFIDF_VALUES = f"{WITH_FEATURES} SELECT example_id, term, split, value FROM entries"

LIMITED_VOCABULARY = f"""{WITH_FEATURES}
{_SELECT_INDEXED_TERMS} FROM (FROM vocabulary WHERE df >= 2 ORDER BY df DESC, term LIMIT 5000)"""

TOP_TERMS = f"""{WITH_FEATURES}, training AS (
    SELECT label, count(*) AS n_own, sum(n_own) OVER () - n_own AS n_others
    FROM examples WHERE split = 'train' GROUP BY label
), sums AS (
    SELECT label, term, count(*) AS n_examples, sum(value) AS own,
        sum(own) OVER (PARTITION BY term) - own AS others
    FROM entries WHERE split = 'train' GROUP BY label, term
), scores AS (
    SELECT *, round(own / n_own - IF(n_others = 0, 0, others / n_others), 9) AS score
    FROM sums JOIN training USING (label)
)
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY score DESC, term))::INTEGER AS position,
    term, score, n_examples
FROM scores QUALIFY position <= 20"""
