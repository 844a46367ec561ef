"""Model inference on normalised comments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions import reasons
from gripelens.functions.literals import lookup
from gripelens.functions.reasons import TOP_CLASS_CODE
from gripelens.model import Model
from gripelens.operators.relational import with_columns_no_pushdown
from gripelens.operators.tfidf import MAX_BROADCAST_BYTES
from gripelens.operators.weights import BroadcastWeights, JoinedWeights


class Classifier:
    """Adds model predictions to a DataFrame with the columns route and normal_text.

    A row without a route gets null predictions. A route missing from the model fails the job.
    The model is broadcast if its size is within ``max_broadcast_bytes``, and joined otherwise.
    """

    def __init__(self, model: Model, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        self.model = model
        size_bytes = model.terms.selectExpr(
            "sum(octet_length(term) + 8 * size(weights) + 24)"
        ).first()[0]
        can_broadcast = (size_bytes or 0) <= max_broadcast_bytes
        self._weights = (
            BroadcastWeights(model) if can_broadcast else JoinedWeights(model)
        )

    def labels(self) -> Column:
        """Return the reason labels for each row's route, ordered by class code."""
        return lookup(self.model.labels, "route", "array<string>")

    def margins(self, df: DataFrame) -> DataFrame:
        """Add margins, ordered by class code. A text with no known terms gets the intercepts."""
        return self._weights.margins(df)

    def first_reason(
        self, df: DataFrame, output_col: str = "first_reason"
    ) -> DataFrame:
        """Add margins and the reason with the highest margin."""
        return self.margins(df).withColumn(
            output_col, F.get(self.labels(), F.expr(TOP_CLASS_CODE))
        )

    def probabilities(
        self,
        df: DataFrame,
        margin_to_score: Callable[[str], str] = reasons.huber_probability,
    ) -> DataFrame:
        """Add margins and probabilities, ordered by class code. The probabilities sum to 1."""
        return (
            self.margins(df)
            .selectExpr(
                "*",
                f"transform(margins, margin -> {margin_to_score('margin')}) AS scores",
            )
            .selectExpr(
                "* EXCEPT (scores)",
                f"{reasons.normalise_scores('scores')} AS probabilities",
            )
        )

    def top_two(self, df: DataFrame, distinct_second: bool = False) -> DataFrame:
        """Add first_reason, first_prob, second_reason, second_prob and the probability gap.

        The second reason is the lowest-coded class with the second highest probability. Clipped
        margins often tie, so it can equal the first reason unless ``distinct_second`` is set.
        """
        candidates_expr = "probabilities"
        if distinct_second:
            candidates_expr = (
                "transform(probabilities, (p, y) -> IF(y = first_code, -1, p))"
            )
        second_code_expr = (
            f"int(greatest(array_position({candidates_expr}, runner_up), 1) - 1)"
        )
        ranked_df = self.probabilities(df).selectExpr(
            "*",
            f"{TOP_CLASS_CODE} AS first_code",
            "coalesce(get(sort_array(probabilities, false), 1), probabilities[0]) AS runner_up",
        )
        labels = self.labels()
        return with_columns_no_pushdown(
            ranked_df,
            first_reason=F.get(labels, "first_code"),
            first_prob=F.expr("probabilities[first_code]"),
            second_reason=F.get(labels, F.expr(second_code_expr)),
            second_prob=F.col("runner_up"),
            gap=F.expr("probabilities[first_code] - runner_up"),
        ).drop("first_code", "runner_up")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the four published reason columns by applying the business rules to the top two."""
        outlier_exprs = (repr(reasons.OUTLIER), "1D", "''", "NULL")
        ranked_exprs = ("first_reason", "first_prob", "second_reason", "second_prob")
        swapped_exprs = ranked_exprs[2:] + ranked_exprs[:2]
        output_exprs = (
            f"""CASE WHEN {reasons.IS_STOCK_PHRASE} THEN {outlier}
                WHEN gap <= {reasons.SWAP_THRESHOLD} THEN {swapped}
                ELSE {ranked} END AS {name}"""
            for name, outlier, swapped, ranked in zip(
                reasons.REASON_COLUMNS, outlier_exprs, swapped_exprs, ranked_exprs
            )
        )
        return self.top_two(df).selectExpr("*", *output_exprs)

    def evidence(self, df: DataFrame, n_terms: int) -> DataFrame:
        """Add first_reason and evidence, the top ``n_terms`` terms contributing to that reason."""
        return self._weights.evidence(self.first_reason(df), n_terms)
