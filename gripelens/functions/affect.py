"""Flatten raw predictions from external text models into sentiment and emotion columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotions that carry no information about a complaint.
NEUTRAL_EMOTIONS = ("others", "joy")

# Default values published when a model returns no prediction.
NO_ANSWER_DEFAULTS = {
    "sentiment": "No sentiment",
    "sentiment_prob": 1.0,
    "negative_emotion": "No emotion",
    "negative_emotion_prob": 1.0,
}

# Default values published when the models were not run.
NOT_SCORED_DEFAULTS = {
    "sentiment": "",
    "sentiment_prob": 1.0,
    "negative_emotion": "",
    "negative_emotion_prob": 1.0,
}

AFFECT_COLUMNS = tuple(NO_ANSWER_DEFAULTS)


def predicted_label_probability(prediction: Column) -> Column:
    """Return the probability of the predicted label, or null if it is missing."""
    return F.try_element_at(prediction["probas"], prediction["output"])


def build_affect_columns(sentiment: Column, emotion: Column) -> dict[str, Column]:
    """Build the four affect columns. Neutral emotions map to null."""
    is_negative = ~emotion["output"].isin(*NEUTRAL_EMOTIONS)
    return {
        "sentiment": sentiment["output"],
        "sentiment_prob": predicted_label_probability(sentiment),
        "negative_emotion": F.when(is_negative, emotion["output"]),
        "negative_emotion_prob": F.when(
            is_negative, predicted_label_probability(emotion)
        ),
    }


def fill_affect_nulls() -> dict[str, Column]:
    """Fill nulls in the affect columns with defaults. Unlike ``fillna``, this preserves NaN."""
    return {
        name: F.coalesce(name, F.lit(value))
        for name, value in NO_ANSWER_DEFAULTS.items()
    }
