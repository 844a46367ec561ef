"""DuckDB SQL fragments shared by the reference queries.

Every rule is implemented independently of the Spark code, so that comparing the two is a
meaningful test. The SQL favours readability and is not meant to scale.
"""

PUBLISHED_COLUMNS = (
    "ord_order_id, cus_cust_id, nps, comment, response_end_dt, detraction_reason_1, "
    "detraction_reason_1_prob, detraction_reason_2, detraction_reason_2_prob, sentiment, "
    "sentiment_prob, negative_emotion, negative_emotion_prob, aud_from_interface, aud_ins_dttm, "
    "aud_upd_dttm, aud_transaction_id"
)
RESPONSE_COLUMNS = (
    "survey_id, site, rol, buyer_id, order_id, end_date, nota_nps, nps, detraction_reason_nps, "
    "comments, shipping_seller, loaded_at"
)
RUN_TIME = "TIMESTAMP '2024-01-06 06:00:00'"
STOCK_PHRASES = (
    "('tod bien', 'nad', 'tod', 'si', 'no', 'no se', 'sin comentari', 'mejor')"
)
REASON_SWAP_RULES = """(VALUES
    ('Demoras en la entrega', 'Costo del envío', 0.30::DOUBLE),
    ('Precio del producto', 'Costo del envío', 0.30::DOUBLE),
    ('Demoras en la entrega', 'Problemas en el retiro en sucursal', 0.45::DOUBLE)
) AS exchanges (first_reason, second_reason, max_gap)"""

ROUTED_COMMENTS = """
SELECT * FROM survey_responses JOIN site_routes USING (site) WHERE comments IS NOT NULL"""
DETRACTOR_COMMENTS = f"{ROUTED_COMMENTS} AND rol = 'B' AND nps = -1"
UNPUBLISHED = "NOT EXISTS (FROM reason_predictions WHERE ord_order_id = order_id)"

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13)"
_PRONOUN_SUFFIX = "(me|se|sel[ao]s?|l[aeo]s?|nos)$"
_DERIVATIONAL_SUFFIX = (
    "(anzas?|ic[oa]s?|ismos?|[ai]bles?|istas?|os[oa]s?|[ai]mientos?"
    "|(ic)?(ador|adoras?|adores|aciones|antes?|ancias?)|(ante|able|ible)?mente"
    "|(abil|ic|iv)?idad(es)?|(at)?iv[ao]s?)$"
)
_Y_VERB_SUFFIX = "y(a|e|an|en|eron|endo|o|as|es|ais|amos)$"
_VERB_SUFFIX = (
    "(en|es|emos|[aei]remos|(aba|ara|iera)(s|n|is)?|(ase|iese)(s|n|is)?|[ai]d[ao]s?|[aei][dr]"
    "|[ai]ste(is)?|an|as|aron|ieron|ando|iendo|[ai]mos)$"
)


def build_order_by_desc(columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def build_stems_query(words_query: str) -> str:
    """Build a query returning (word, stem) from a query of distinct Spanish words."""
    return rf"""
    WITH regions AS (
        SELECT word,
            length(regexp_extract(word,
                '(?s)^(.[^aeiou]+[aeiou]|[aeiou]{{2,}}[^aeiou]|[^aeiou][aeiou].|.*)')) AS rv,
            length(regexp_extract(word, '(?s)^(.*?[aeiou][^aeiou]|.*)')) AS r1,
            length(regexp_extract(word, '(?s)^((.*?[aeiou][^aeiou]){{2}}|.*)')) AS r2
        FROM ({words_query})
    ), without_pronoun AS (
        SELECT *, CASE
            WHEN regexp_matches(word[rv + 1:], '(ando|iendo|ar|er|ir){_PRONOUN_SUFFIX}')
                OR regexp_matches(word[rv:], 'uyendo{_PRONOUN_SUFFIX}')
            THEN regexp_replace(word, '{_PRONOUN_SUFFIX}', '') ELSE word END AS w
        FROM regions
    ), without_ending AS (
        SELECT word, rv, CASE
            WHEN w[r1 + 1:] LIKE '%amente' THEN left(w, -6)[:r2]
                || regexp_replace(left(w, -6)[r2 + 1:], '((at)?iv|os|ic|ad)$', '')
            WHEN w[r2 + 1:] LIKE '%uciones' THEN left(w, -6)
            WHEN regexp_matches(w[r2 + 1:], 'encias?$') THEN regexp_replace(w, 'encias?$', 'ente')
            WHEN regexp_matches(w[r2 + 1:], '{_DERIVATIONAL_SUFFIX}')
                THEN w[:r2] || regexp_replace(w[r2 + 1:], '{_DERIVATIONAL_SUFFIX}', '')
            WHEN regexp_matches(w[rv:], 'u{_Y_VERB_SUFFIX}') THEN regexp_replace(w, '{_Y_VERB_SUFFIX}', '')
            WHEN regexp_matches(w[rv - 1:], 'gu(en|es|emos)$')
                THEN regexp_replace(w, 'u(en|es|emos)$', '')
            ELSE w[:rv] || regexp_replace(w[rv + 1:], '{_VERB_SUFFIX}', '') END AS v
        FROM without_pronoun
    )
    SELECT word, CASE
        WHEN v[rv:] LIKE '%gue' THEN left(v, -2)
        ELSE v[:rv] || regexp_replace(v[rv + 1:], '(os|a|o|e)$', '') END AS stem
    FROM without_ending"""


def build_normalised_query(source_query: str) -> str:
    """Add clean_text and normal_text to a query that has route and comments columns."""
    return rf"""
    WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS raw_no FROM ({source_query})),
    folded AS (
        SELECT raw_no, route, replace(replace(replace(translate(
            lower(strip_accents(comments)), 'ºª', 'oa'), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe') AS text
        FROM raw
    ), cut AS (
        SELECT raw_no, route, string_split(
            regexp_replace(trim(text, {_WHITE_SPACE}), '[^a-z_\t\n\r]', ' ', 'g'), ' ') AS words
        FROM folded
    ), pieces AS MATERIALIZED (
        SELECT * FROM (
            SELECT raw_no, route, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM cut
        ) ANTI JOIN stop_words USING (route, word)
        WHERE word != ''
    ), joined AS (
        SELECT raw_no,
            string_agg(word, ' ' ORDER BY place) AS cleaned,
            string_agg(IF(route = 'es', stem, word), ' ' ORDER BY place) AS stemmed
        FROM pieces JOIN ({build_stems_query("SELECT DISTINCT word FROM pieces")}) USING (word)
        GROUP BY raw_no
    )
    SELECT raw.* EXCLUDE (raw_no),
        trim(coalesce(cleaned, ''), {_WHITE_SPACE}) AS clean_text,
        trim(coalesce(stemmed, ''), {_WHITE_SPACE}) AS normal_text
    FROM raw LEFT JOIN joined USING (raw_no)"""


def build_term_counts_query(table: str, key: str) -> str:
    """Build a query returning (``key``, term, n_words, tf) from a table with normal_text."""
    return f"""
    SELECT {key}, term, len(string_split(term, ' '))::INTEGER AS n_words, count(*) AS tf
    FROM (
        SELECT {key}, unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS term
        FROM (
            SELECT {key}, unnest(tokens) AS a, unnest(tokens[2:]) AS b, unnest(tokens[3:]) AS c
            FROM (SELECT *, regexp_extract_all(normal_text, '[a-z_]{{2,}}') AS tokens FROM {table})
        )
    )
    WHERE term IS NOT NULL
    GROUP BY ALL"""


def scored(source_query: str) -> str:
    """Build a WITH clause that applies the stored models to a query with route and normal_text.

    Its CTEs include ``known`` (per term), ``classes`` (per class), and ``ranked`` and
    ``predicted`` (per input row).
    """

    def build_prediction_expr(outlier: str, default: str, swapped: str) -> str:
        return f"IF(is_outlier, {outlier}, IF(gap <= max_gap, {swapped}, {default}))"

    return f"""
    WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({source_query})),
    known AS MATERIALIZED (
        SELECT text_no, term, weights,
            tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY text_no)) AS value
        FROM ({build_term_counts_query("texts", "text_no, route")}) JOIN model_terms USING (route, term)
    ), margins AS (
        SELECT text_no, c.y, c.label AS reason,
            any_value(intercept) + coalesce(sum(value * weights[c.y + 1]), 0) AS margin,
            (greatest(-1, least(1, margin)) + 1) / 2 AS clipped
        FROM texts JOIN model_classes AS c USING (route) LEFT JOIN known USING (text_no)
        GROUP BY text_no, c.y, c.label
    ), classes AS MATERIALIZED (
        SELECT *, IF(sum(clipped) OVER own = 0, 1 / count(*) OVER own,
            clipped / sum(clipped) OVER own) AS probability
        FROM margins WINDOW own AS (PARTITION BY text_no)
    ), firsts AS (
        SELECT text_no,
            first(y ORDER BY margin DESC, y) AS first_y,
            first(reason ORDER BY margin DESC, y) AS first_reason,
            first(probability ORDER BY margin DESC, y) AS first_prob,
            list(probability ORDER BY probability DESC)[2] AS second_prob
        FROM classes GROUP BY text_no
    ), seconds AS (
        SELECT text_no, arg_min(reason, y) AS second_reason
        FROM classes JOIN firsts USING (text_no)
        WHERE probability = second_prob GROUP BY text_no
    ), ranked AS (
        SELECT *, first_prob - second_prob AS gap, normal_text IN {STOCK_PHRASES} AS is_outlier
        FROM texts JOIN firsts USING (text_no) JOIN seconds USING (text_no)
        LEFT JOIN {REASON_SWAP_RULES} USING (first_reason, second_reason)
    ), predicted AS (
        SELECT *,
            {build_prediction_expr("'Outlier'", "first_reason", "second_reason")} AS detraction_reason_1,
            {build_prediction_expr("1", "first_prob", "second_prob")} AS detraction_reason_1_prob,
            {build_prediction_expr("''", "second_reason", "first_reason")} AS detraction_reason_2,
            {build_prediction_expr("NULL", "second_prob", "first_prob")} AS detraction_reason_2_prob
        FROM ranked
    )"""


LABELLED_ES = """
SELECT 'es' AS route, example_id, comments, detraction_reason AS label FROM labelled_es
WHERE comments IS NOT NULL AND detraction_reason NOT IN ('Outlier', 'Otros')"""

LABELLED_PT = """
SELECT 'pt' AS route, example_id, comments, review AS label FROM labelled_pt
WHERE comments IS NOT NULL AND review NOT IN (
    'Outlier', 'Otros motivos', 'Ambiguo', 'Problemas en el retiro en sucursal')"""


def build_dataset_query(labelled_query: str) -> str:
    """Build the training dataset query from a query of labelled comments."""
    encoded_query = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY route ORDER BY label) - 1)::INTEGER AS y
    FROM ({labelled_query})"""
    return f"SELECT * FROM ({build_normalised_query(encoded_query)}) WHERE normal_text != ''"


CURRENT_RESPONSES = f"""
SELECT *, count(*) OVER (PARTITION BY survey_id) AS n_deliveries FROM survey_responses
QUALIFY row_number() OVER (
    PARTITION BY survey_id ORDER BY {build_order_by_desc("loaded_at, " + RESPONSE_COLUMNS)}) = 1"""
