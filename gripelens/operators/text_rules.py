"""Text normalisation rules for model inputs, serialised and stored with the model."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.errors import InvalidModelError
from gripelens.functions.text import normalise, normalise_portuguese
from gripelens.operators.relational import with_columns_no_pushdown
from gripelens.operators.transliteration import transliterate

# "shared": common cleaning, with stemming on the Spanish route. "portuguese": full Portuguese rules.
NORMALISERS = ("shared", "portuguese")


@dataclass(frozen=True)
class TextRules:
    """One of ``NORMALISERS``, its stop words, and whether to transliterate text to ASCII first."""

    normaliser: str = "shared"
    transliterates: bool = False
    stop_words: Iterable[str] = ()

    def __post_init__(self):
        if self.normaliser not in NORMALISERS:
            raise InvalidModelError(f"unknown text rules: {self.normaliser!r}")
        object.__setattr__(self, "stop_words", tuple(sorted(self.stop_words)))

    @classmethod
    def from_json(cls, json_str: str) -> "TextRules":
        """Deserialise ``to_json`` output, raising ``InvalidModelError`` for unrecognised rules."""
        try:
            return cls(**json.loads(json_str))
        except (TypeError, ValueError) as error:
            raise InvalidModelError(f"unknown text rules: {error}") from error

    def to_json(self) -> str:
        """Serialise the rules to JSON."""
        return json.dumps(asdict(self))

    def normalise(self, text: Column, route: str) -> Column:
        """Normalise ``text`` for ``route`` using the configured normaliser and stop words."""
        if self.normaliser == "portuguese":
            return normalise_portuguese(text, self.stop_words)
        return normalise(text, route, {route: self.stop_words})


def normalise_by_route_rules(
    rows: DataFrame, rules: Mapping[str, TextRules], text: str = "comments"
) -> DataFrame:
    """Add normal_text using the ``rules`` for each row's route, or null if the route has none."""
    if any(route_rules.transliterates for route_rules in rules.values()):
        rows = transliterate(rows, text, "ascii_text")

    def normalise_for_route(route: str, route_rules: TextRules) -> Column:
        source_text = F.col("ascii_text" if route_rules.transliterates else text)
        return route_rules.normalise(
            F.when(F.col("route") == route, source_text), route
        )

    normal_text = F.coalesce(
        *(
            normalise_for_route(route, route_rules)
            for route, route_rules in rules.items()
        )
    )
    return with_columns_no_pushdown(rows, normal_text=normal_text).drop("ascii_text")
