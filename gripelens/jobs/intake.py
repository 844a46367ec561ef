"""Validation of raw responses before downstream jobs consume them."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.operators.responses import validation_rules
from gripelens.session import run_concurrently
from gripelens.sources import schemas
from gripelens.sources.workspace import Workspace


def validate_responses(workspace: Workspace) -> DataFrame:
    """Write the valid responses and quarantine the invalid ones with the rules they violate.

    Returns the count and fraction of rows that violate each rule, plus a row for 'valid'.
    """
    inputs = workspace.inputs
    inputs.check("survey_responses", "site_routes")
    responses = inputs.read("survey_responses")
    rules = validation_rules(inputs.site_routes())
    is_valid = ~reduce(operator.or_, rules.values())
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    invalid = responses.filter(~is_valid).withColumn("broken_rules", violations)
    valid_table = workspace.table("valid_responses", schemas.RESPONSES)
    run_concurrently(
        workspace.spark,
        lambda: valid_table.replace(responses.filter(is_valid)),
        lambda: workspace.quarantine("survey_responses").replace(invalid),
    )
    conditions = {**rules, "valid": is_valid}
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        responses.agg(F.count("*").alias("n_all"), *counts)
        .unpivot("n_all", list(conditions), "rule_name", "n_rows")
        .selectExpr("rule_name", "n_rows", "try_divide(n_rows, n_all) AS share")
    )
