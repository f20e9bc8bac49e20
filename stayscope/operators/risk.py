"""Churn risk, expected loss and feature attributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    posexplode,
    row_number,
    sort_array,
)

from stayscope.functions.features import lookup_by_ordinal, is_complete
from stayscope.functions.literals import sql_literal
from stayscope.functions.scoring import margin
from stayscope.model import Model
from stayscope.operators.baseline import FeatureStats, attribution, melt
from stayscope.operators.scoring import predict_probability, score
from stayscope.operators.segments import segment_totals
from stayscope.spec import CHURN, SEGMENT_COLUMNS, FeatureSpec


def risk_by_segment(
    customers: DataFrame,
    model: Model,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    value_col: str = "customer_value",
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Aggregate expected churners and value at risk per segment, with rollup totals."""
    aggregates = {
        "n_customers": count("*"),
        "n_predicted": F.sum("prediction"),
        "expected_churners": F.sum("probability_churn"),
        "value_at_risk": F.sum(col("probability_churn") * col(value_col)),
    }
    return segment_totals(
        score(customers.filter(is_complete(spec)), model), segment_cols, aggregates
    )


def top_customers_by_expected_loss(
    customers: DataFrame,
    model: Model,
    top_n: int = 100,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    value_col: str = "customer_value",
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Return the `top_n` customers in each segment, ranked by churn probability times customer value.

    For `top_n` up to 1000, Spark applies the per-segment limit within each task before the shuffle,
    so no single task receives all the rows of a large segment.
    """
    rank_window = Window.partitionBy(*segment_cols).orderBy(
        desc("value_at_risk"), spec.key
    )
    return (
        predict_probability(customers.filter(is_complete(spec)), model)
        .withColumn("value_at_risk", col("probability_churn") * col(value_col))
        .withColumn("risk_rank", row_number().over(rank_window))
        .select(
            spec.key, *segment_cols, "risk_rank", "probability_churn", "value_at_risk"
        )
        .filter(col("risk_rank") <= top_n)
    )


def feature_attributions(df: DataFrame, model: Model, stats: FeatureStats) -> DataFrame:
    """Compute each feature's contribution to each row's margin as weight * (x - mean), the Shapley value for a
    linear model (Lundberg and Lee, 2017). The attribution is null for non-finite values.
    """
    spec = stats.spec
    return melt(df, [spec.key], spec.names).select(
        spec.key,
        lookup_by_ordinal(spec.names).alias("feature"),
        attribution(model, stats).alias("attribution"),
    )


def churn_reasons(
    customers: DataFrame, model: Model, stats: FeatureStats, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features that increase the margin most for each customer predicted to churn.

    Features are ranked within each row to avoid a shuffle.
    """
    spec = stats.spec
    terms = ", ".join(
        f"struct(-{sql_literal(weight)} * ({name} - {sql_literal(mean)}) AS negated, {ordinal} AS ordinal, "
        f"double({name}) AS value)"
        for ordinal, (name, weight, mean) in enumerate(
            zip(model.features, model.weights, stats.mean, strict=True)
        )
    )
    top_terms = F.slice(sort_array(expr(f"array({terms})")), 1, top_n)
    return (
        customers.filter(margin(model) > 0)
        .select(spec.key, posexplode(top_terms).alias("place", "term"))
        .select(spec.key, "place", "term.*")
        .filter("negated < 0")
        .select(
            spec.key,
            (col("place") + 1).alias("reason_rank"),
            lookup_by_ordinal(spec.names).alias("feature"),
            col("value").alias("feature_value"),
            (-col("negated")).alias("attribution"),
        )
    )
