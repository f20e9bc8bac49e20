"""Apply models to flat feature rows. Incomplete rows are kept with a null score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, inline, struct

from stayscope.functions.clock import utc_day
from stayscope.functions.features import is_complete
from stayscope.functions.literals import sql_array, sql_literal
from stayscope.functions.scoring import (
    column_margin,
    margin,
    predicted_class,
    probability,
)
from stayscope.model import Model
from stayscope.operators.deployments import with_deployment
from stayscope.spec import CHURN, FeatureSpec


def with_margin(df: DataFrame, model: Model) -> DataFrame:
    return df.withColumn("margin", margin(model))


def with_margins(
    df: DataFrame, models: Sequence[Model], spec: FeatureSpec = CHURN
) -> DataFrame:
    """Return each row once per model, with `model_id` and `margin`, scoring all models in a single scan."""
    models_sql = ", ".join(
        f"struct({sql_literal(m.model_id)}, {sql_array(m.coefficients)})"
        for m in models
    )
    models_array = expr(f"array({models_sql})").cast(
        "array<struct<model_id: bigint, coefficients: array<double>>>"
    )
    exploded = df.select("*", inline(models_array))
    return exploded.withColumn(
        "margin", column_margin("coefficients", spec.names)
    ).drop("coefficients")


def predict_class(df: DataFrame, model: Model) -> DataFrame:
    return df.withColumn("prediction", predicted_class(margin(model)))


def predict_probability(df: DataFrame, model: Model) -> DataFrame:
    return df.withColumn("probability_churn", probability(margin(model)))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add `prediction` and `probability_churn`. Spark evaluates the shared margin expression once per row."""
    return predict_probability(predict_class(df, model), model)


def score_as_deployed(
    df: DataFrame,
    time_col: str,
    deployments: DataFrame,
    registry: DataFrame,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Score each row with the model deployed to its endpoint as of `time_col`, and add `deployment_id` and
    `model_id`. The score is null if there is no active deployment or its model is not in the registry.
    """
    coefficients_sql = ", ".join([*(f"w_{name}" for name in spec.names), "intercept"])
    models = registry.selectExpr(
        "model_id", f"array({coefficients_sql}) AS coefficients"
    )
    z = column_margin("coefficients", spec.names)
    scores = {"prediction": predicted_class(z), "probability_churn": probability(z)}
    return (
        with_deployment(df, time_col, deployments, models)
        .withColumns(scores)
        .drop("coefficients")
    )


def shadow_comparison(
    traffic: DataFrame, new_model: Model, old_model: Model, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Summarize how predictions would change per day and endpoint if `new_model` replaced `old_model`."""
    z_new, z_old = col("z_new"), col("z_old")
    probability_diff = F.abs(probability(z_new) - probability(z_old))
    return (
        traffic.filter(is_complete(spec))
        .select(
            utc_day("ts").alias("day"),
            "endpoint",
            margin(new_model).alias("z_new"),
            margin(old_model).alias("z_old"),
        )
        .groupBy("day", "endpoint")
        .agg(
            count("*").alias("n_rows"),
            count_if((z_old <= 0) & (z_new > 0)).alias("n_to_churn"),
            count_if((z_old > 0) & (z_new <= 0)).alias("n_to_stay"),
            avg(probability_diff).alias("mean_gap"),
            F.max(probability_diff).alias("max_gap"),
        )
    )


def live_accuracy(
    traffic: DataFrame,
    customers: DataFrame,
    deployments: DataFrame,
    registry: DataFrame,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Compute accuracy per day and deployed model, using each customer's latest prediction of the day."""
    customer_traffic = traffic.filter(col(spec.key).isNotNull() & is_complete(spec))
    # Score before aggregating so that only four values per customer and day are shuffled.
    latest_predictions = (
        score_as_deployed(customer_traffic, "ts", deployments, registry, spec)
        .groupBy(spec.key, utc_day("ts").alias("day"))
        .agg(F.max(struct("ts", "log_id", "model_id", "prediction")).alias("last"))
        .select(spec.key, "day", "last.model_id", "last.prediction")
        .filter("prediction IS NOT NULL")
    )
    labels = customers.selectExpr(spec.key, f"{spec.label.name} AS label").filter(
        "label IN (0, 1)"
    )
    return (
        latest_predictions.join(labels, spec.key)
        .groupBy("day", "model_id")
        .agg(
            count("*").alias("n_customers"),
            F.sum("label").alias("n_churned"),
            F.sum("prediction").alias("n_predicted"),
            expr("count_if(prediction = label)").alias("n_correct"),
        )
        .withColumn("accuracy", expr("n_correct / n_customers"))
    )
