"""DuckDB reference queries for ``plans.affect``."""

from gripelens.plans.shared_sql import DETRACTOR_COMMENTS, RUN_TIME

LATEST_AFFECT = """
SELECT survey_id, scored_at, a.sentiment.output AS sentiment,
    a.sentiment.probas[a.sentiment.output] AS sentiment_prob,
    IF(emotion.output IN ('others', 'joy'), NULL, emotion.output) AS negative_emotion,
    emotion.probas[negative_emotion] AS negative_emotion_prob
FROM affect_scores AS a
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY scored_at DESC) = 1"""

PUBLISHED_WITH_AFFECT = f"""
WITH answers AS (
    SELECT order_id, comments, a.*
    FROM survey_responses JOIN ({LATEST_AFFECT}) AS a USING (survey_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, comments ORDER BY scored_at DESC, survey_id DESC) = 1
), matched AS (
    SELECT p.*, a, p.sentiment = '' AND p.negative_emotion = '' AND scored_at IS NOT NULL AS fills
    FROM reason_predictions AS p
    LEFT JOIN answers AS a ON order_id = ord_order_id AND comments = comment
)
SELECT * EXCLUDE (a, fills) REPLACE (
    IF(fills, coalesce(a.sentiment, 'No sentiment'), sentiment) AS sentiment,
    IF(fills, coalesce(a.sentiment_prob, 1), sentiment_prob) AS sentiment_prob,
    IF(fills, coalesce(a.negative_emotion, 'No emotion'), negative_emotion) AS negative_emotion,
    IF(fills, coalesce(a.negative_emotion_prob, 1), negative_emotion_prob) AS negative_emotion_prob,
    IF(fills, {RUN_TIME}, aud_upd_dttm) AS aud_upd_dttm)
FROM matched"""

PUNCTUATION_SENTIMENT = f"""
WITH weighed AS (
    SELECT survey_id, len(string_split(comments, '!')) AS neg,
        len(string_split(comments, '.')) AS neu,
        len(string_split(comments, ')')) AS pos, neg + neu + pos AS total
    FROM ({DETRACTOR_COMMENTS})
)
SELECT survey_id,
    CASE greatest(neg, neu, pos) WHEN neg THEN 'NEG' WHEN neu THEN 'NEU' ELSE 'POS'
    END AS sentiment,
    greatest(neg, neu, pos) / total AS sentiment_prob,
    MAP {{'NEG': neg / total, 'NEU': neu / total, 'POS': pos / total}} AS probas
FROM weighed"""
