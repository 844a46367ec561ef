"""Sentiment and emotion: run external text models and read their stored predictions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gripelens.functions.affect import build_affect_columns
from gripelens.operators.relational import with_columns_no_pushdown, max_row_per_key
from gripelens.sources.schemas import AFFECT_PREDICTION


class AffectPrediction(NamedTuple):
    """A model's prediction for one text. Any object with these attributes is accepted."""

    output: str
    probas: Mapping[str, float]


# Scores a batch of texts, preserving their order. None indicates a failed call.
Scorer = Callable[[Sequence[str]], Iterable[AffectPrediction | None]]

# The punctuation mark that indicates each sentiment, in tie-breaking order.
_SENTIMENT_PUNCTUATION = {"NEG": "!", "NEU": ".", "POS": ")"}


class LazyScorer:
    """A scorer loaded lazily on the executor, for models too large to serialise with a task."""

    def __init__(self, load_scorer: Callable[[], Scorer]):
        self._load = load_scorer
        self._scorer: Scorer | None = None

    def __call__(self, texts: Sequence[str]) -> Iterable[AffectPrediction | None]:
        if self._scorer is None:
            self._scorer = self._load()
        return self._scorer(texts)


def punctuation_scorer(texts: Sequence[str]) -> Iterator[AffectPrediction]:
    """Predict baseline sentiment from counts of exclamation marks, full stops and smileys."""
    for text in texts:
        weights = {
            label: 1 + text.count(mark)
            for label, mark in _SENTIMENT_PUNCTUATION.items()
        }
        total = sum(weights.values())
        probas = {label: weight / total for label, weight in weights.items()}
        yield AffectPrediction(max(weights, key=weights.get), probas)


def with_predictions(df: DataFrame, text_col: str, **scorers: Scorer) -> DataFrame:
    """Add one prediction struct per named scorer, scoring each distinct text once per batch."""
    prediction_type = to_arrow_type(AFFECT_PREDICTION)

    def make_udf(scorer: Scorer):
        @F.arrow_udf(AFFECT_PREDICTION)
        def predict(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            distinct_texts = encoded.dictionary.to_pylist()
            predictions = [
                None if prediction is None else (prediction.output, prediction.probas)
                for _, prediction in zip(
                    distinct_texts, scorer(distinct_texts), strict=True
                )
            ]
            return pa.array(predictions, prediction_type).take(encoded.indices)

        return predict

    columns = {name: make_udf(scorer)(text_col) for name, scorer in scorers.items()}
    return with_columns_no_pushdown(df, **columns)


def flatten_affect(predictions_df: DataFrame) -> DataFrame:
    """Flatten the sentiment and emotion structs into the four affect columns."""
    return predictions_df.withColumns(
        build_affect_columns(F.col("sentiment"), F.col("emotion"))
    ).drop("emotion")


def get_latest_affect(calls_df: DataFrame) -> DataFrame:
    """Return scored_at and the affect columns of each survey_id's latest call, even if it failed."""
    return max_row_per_key(flatten_affect(calls_df), ["survey_id"], "scored_at")
