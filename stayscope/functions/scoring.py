"""Scoring expressions for logistic regression: margin, predicted class, probability and log loss."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, floor, greatest, least, lit, log1p

from stayscope.functions.features import finite_or_null_sql
from stayscope.functions.literals import sql_literal
from stayscope.model import Model

# Terms are scaled down by this factor, summed and scaled back up. A power of two loses no precision, and it
# prevents very large inputs from overflowing to opposite infinities that sum to NaN.
_OVERFLOW_SCALE = 2.0**64


def margin_sql(coefficients: Sequence[str], inputs: Sequence[str]) -> str:
    """Build SQL for intercept + sum(weight * input), null unless all inputs are finite. Pass the intercept last."""
    *weights, intercept = (
        f"({term} * {sql_literal(1 / _OVERFLOW_SCALE)})" for term in coefficients
    )
    terms = [
        f"{weight} * {value}" for weight, value in zip(weights, inputs, strict=True)
    ]
    scaled_sum = f"({' + '.join([intercept, *terms])})"
    return f"{finite_or_null_sql(scaled_sum)} * {sql_literal(_OVERFLOW_SCALE)}"


def model_margin_sql(model: Model, inputs: Sequence[str]) -> str:
    return margin_sql([sql_literal(float(term)) for term in model.coefficients], inputs)


def margin(model: Model) -> Column:
    """Compute the model's margin from its feature columns."""
    return expr(model_margin_sql(model, model.features))


def column_margin(coefficients_col: str, names: Sequence[str]) -> Column:
    """Compute the margin from per-row coefficients, given as an array column of weights followed by the intercept."""
    return expr(
        margin_sql(
            [f"{coefficients_col}[{index}]" for index in range(len(names) + 1)], names
        )
    )


def predicted_class(z: Column) -> Column:
    """Return 1 for a positive margin. Thresholding the probability would fail, as it rounds to 0.5 for tiny margins."""
    return (z > 0).cast("int")


def probability(z: Column) -> Column:
    return 1 / (1 + exp(-z))


def probability_bin(p: Column) -> Column:
    """Assign a non-null probability to one of ten equal-width bins, numbered 0 to 9."""
    return least(floor(10 * p), lit(9)).cast("int")


def log_loss(z: Column, label: Column) -> Column:
    """Compute ln(1 + exp(-s * z)) with s = 2 * label - 1, in a numerically stable form that avoids overflow."""
    return greatest((1 - 2 * label) * z, lit(0.0)) + log1p(exp(-F.abs(z)))
