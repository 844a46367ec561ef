"""Conversion of class margins to probabilities, and business rules applied to the predictions.

The formulas are Spark SQL strings so that they can be used inside SQL lambda functions.
"""

from typing import NamedTuple

OUTLIER = "Outlier"
LATE_DELIVERY = "Demoras en la entrega"

# Normalised comments that consist only of a stock phrase and give no complaint reason.
STOCK_PHRASES = (
    "tod bien",
    "nad",
    "tod",
    "si",
    "no",
    "no se",
    "sin comentari",
    "mejor",
)

REASON_COLUMNS = (
    "detraction_reason_1",
    "detraction_reason_1_prob",
    "detraction_reason_2",
    "detraction_reason_2_prob",
)


class Exchange(NamedTuple):
    """Rule that ranks ``second`` above ``first`` if the probability gap is at most ``max_gap``."""

    first: str
    second: str
    max_gap: float


# Prefer a specific reason over a general one when their probabilities are close.
SWAP_RULES = (
    Exchange(LATE_DELIVERY, "Costo del envío", 0.30),
    Exchange("Precio del producto", "Costo del envío", 0.30),
    Exchange(LATE_DELIVERY, "Problemas en el retiro en sucursal", 0.45),
)

IS_STOCK_PHRASE = f"(normal_text IN {STOCK_PHRASES!r})"

# Maximum probability gap for swapping first_reason and second_reason; null if no rule applies.
SWAP_THRESHOLD = "CASE {} END".format(
    " ".join(
        f"WHEN first_reason = {first!r} AND second_reason = {second!r} THEN {max_gap}D"
        for first, second, max_gap in SWAP_RULES
    )
)


def huber_probability(margin: str) -> str:
    """Convert a margin from a model trained with modified Huber loss to a probability."""
    return f"(greatest(-1D, least(1D, {margin})) + 1) / 2"


def logistic_probability(margin: str) -> str:
    """Convert a margin from a model trained with logistic loss to a probability."""
    return f"1 / (1 + exp(-{margin}))"


def normalise_scores(scores: str) -> str:
    """Scale an array of scores to sum to 1, using a uniform distribution if all scores are 0."""
    normalised_score = f"coalesce(try_divide(score, total), 1 / size({scores}))"
    return f"""aggregate(
        {scores}, 0D, (total, score) -> total + score,
        total -> transform({scores}, score -> {normalised_score}))"""


def argmax(values: str) -> str:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return f"int(array_position({values}, array_max({values})) - 1)"


TOP_CLASS_CODE = argmax("margins")
