"""The reason classification model: per-route classes and a table of term weights."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.errors import InvalidModelError
from gripelens.functions.literals import lookup
from gripelens.functions.text import StopWords
from gripelens.operators.responses import with_normal_text
from gripelens.operators.text_rules import TextRules, normalise_by_route_rules
from gripelens.sources import schemas
from gripelens.sources.frames import collect_small, create_small_df, union_all


class RouteClasses(NamedTuple):
    """The reason labels and intercepts of one route, both ordered by class code."""

    labels: tuple[str, ...]
    intercepts: tuple[float, ...]


@dataclass(frozen=True)
class Model:
    """One linear scorer per route and reason, over TF-IDF vectors of word 1- to 3-grams.

    ``terms`` has the columns route, term, idf and weights, with one weight per class. It stays a
    DataFrame because the vocabulary grows with the corpus. A route without ``text_rules`` uses the
    default normaliser and the stop words from the input tables.
    """

    classes: Mapping[str, RouteClasses]
    terms: DataFrame
    text_rules: Mapping[str, TextRules] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, classes: DataFrame, terms: DataFrame) -> "Model":
        """Build a model from a class table (route, y, label, intercept) and a term table."""
        rows_by_route = defaultdict(list)
        for row in collect_small(classes, "model classes"):
            if None in tuple(row) or not math.isfinite(row.intercept):
                raise InvalidModelError(f"incomplete class: {row}")
            rows_by_route[row.route].append((row.y, row.label, row.intercept))
        validated_classes = {}
        for route, rows in sorted(rows_by_route.items()):
            codes, labels, intercepts = zip(*sorted(rows))
            if codes != tuple(range(len(codes))) or len(set(labels)) < len(labels):
                raise InvalidModelError(
                    f"route {route!r} needs distinct labels with codes from 0 without gaps"
                )
            validated_classes[route] = RouteClasses(labels, intercepts)
        return cls(validated_classes, terms)

    @classmethod
    def combine(cls, models: Iterable["Model"]) -> "Model":
        """Merge ``models`` into one model that covers all of their routes."""
        models = list(models)
        classes = {
            route: model.classes[route] for model in models for route in model.classes
        }
        text_rules = {
            route: rules
            for model in models
            for route, rules in model.text_rules.items()
        }
        return cls(classes, union_all(model.terms for model in models), text_rules)

    @property
    def labels(self) -> dict[str, tuple[str, ...]]:
        """The reason labels of each route, ordered by class code."""
        return {route: classes.labels for route, classes in self.classes.items()}

    def only(self, route: str) -> "Model":
        """Return a model restricted to ``route``."""
        rules = {
            name: route_rules
            for name, route_rules in self.text_rules.items()
            if name == route
        }
        return Model(
            {route: self.classes[route]},
            self.terms.filter(F.col("route") == route),
            rules,
        )

    def with_normal_text(
        self,
        df: DataFrame,
        get_default_stop_words: Callable[[], StopWords],
        text_col: str = "comments",
    ) -> DataFrame:
        """Add normal_text, using the same per-route normalisation as in training.

        ``get_default_stop_words`` is called only if some route has no custom text rules.
        """
        if not self.text_rules:
            return with_normal_text(df, get_default_stop_words(), text_col)
        default_rules = {
            route: TextRules(stop_words=get_default_stop_words().get(route, ()))
            for route in self.classes.keys() - self.text_rules.keys()
        }
        return normalise_by_route_rules(
            df, {**default_rules, **self.text_rules}, text_col
        )

    def is_sound_term(self) -> Column:
        """Return whether a row of ``terms`` has a term, a finite idf and a finite weight per class."""
        n_classes = {route: len(labels) for route, labels in self.labels.items()}
        is_finite = F.expr(
            "forall(array_append(weights, idf), x -> abs(x) < double('inf'))"
        )
        is_complete = F.col("term").isNotNull() & (
            F.size("weights") == lookup(n_classes, "route", "int")
        )
        return (is_complete & is_finite).eqNullSafe(True)

    def class_table(self) -> DataFrame:
        """Return the classes as rows of (route, y, label, intercept)."""
        rows = [
            (route, y, label, intercept)
            for route, classes in self.classes.items()
            for y, (label, intercept) in enumerate(zip(*classes))
        ]
        return create_small_df(self.terms.sparkSession, rows, schemas.MODEL_CLASSES)

    def weight_table(self) -> DataFrame:
        """Return one row per term and class: route, term, y, label, idf, weight, intercept."""
        intercepts = {
            route: classes.intercepts for route, classes in self.classes.items()
        }
        weights_df = self.terms.selectExpr(
            "route", "term", "idf", "posexplode(weights) AS (y, weight)"
        )
        return weights_df.select(
            "route",
            "term",
            F.col("y").cast("bigint"),
            F.get(lookup(self.labels, "route", "array<string>"), "y").alias("label"),
            "idf",
            "weight",
            F.get(lookup(intercepts, "route", "array<double>"), "y").alias("intercept"),
        )

    def coefficients(self) -> DataFrame:
        """Return rows of (route, label, term, weight). Intercept rows have an empty term."""
        intercepts_df = self.class_table().selectExpr(
            "route", "label", "'' AS term", "intercept AS weight"
        )
        return (
            self.weight_table()
            .select(*intercepts_df.columns)
            .unionByName(intercepts_df)
        )
