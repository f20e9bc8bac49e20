"""Skew and drift of each endpoint's traffic, computed with the model that served it.

The traffic log is aggregated once without model weights, which are then applied to the small summaries.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from stayscope.operators.baseline import MISSING, Baseline, summarize_features
from stayscope.operators.deployments import with_deployment
from stayscope.operators.drift import feature_drift, feature_skew
from stayscope.operators.traffic import with_day
from stayscope.sources.storage import materialize

_GROUP_KEYS = ["day", "endpoint", "deployment_id", "model_id"]


def summarize_by_deployment(
    traffic: DataFrame, baseline: Baseline, deployments: DataFrame
) -> DataFrame:
    """Materialize summaries per day, endpoint and deployment. Unmatched traffic has a null `deployment_id`."""
    return materialize(
        summarize_features(
            with_deployment(with_day(traffic), "ts", deployments),
            _GROUP_KEYS,
            baseline.stats,
        )
    )


def _mean_deviation(
    summaries: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    n_finite = F.sum(when(col("bin") != MISSING, col("n_rows")))
    mean = (F.sum("deviation_sum") / n_finite).alias(output_col)
    return summaries.groupBy(*group_cols, "feature").agg(
        mean, F.sum("n_rows").alias("n_rows")
    )


def _weighted_deviations(
    summaries: DataFrame, baseline: Baseline, registry: DataFrame
) -> DataFrame:
    """Join mean deviations to each feature's `weight` (null for unregistered models); their product is importance."""
    feature_names = baseline.spec.names
    weights = registry.selectExpr(
        "model_id", *(f"abs(w_{name}) AS {name}" for name in feature_names)
    )
    return (
        _mean_deviation(summaries, _GROUP_KEYS, "deviation")
        .join(
            _mean_deviation(baseline.summaries, [], "baseline_deviation").drop(
                "n_rows"
            ),
            "feature",
        )
        .join(
            weights.unpivot("model_id", list(feature_names), "feature", "weight"),
            ["model_id", "feature"],
            "left",
        )
    )


def skew_by_deployment(
    traffic: DataFrame, baseline: Baseline, deployments: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute `feature_skew` and `attribution_skew` against the baseline per day, endpoint, deployment and feature.
    Both `importance` (in the traffic) and `baseline_importance` use the deployed model's weights.

    Rows with no matching deployment are excluded. Importances are null if the model is not in the registry.
    """
    baseline = baseline.require_values().stored()
    served_summaries = summarize_by_deployment(traffic, baseline, deployments).filter(
        "deployment_id IS NOT NULL"
    )
    group_cols = ["day", "deployment_id"]
    return (
        _weighted_deviations(served_summaries, baseline, registry)
        .join(
            feature_skew(served_summaries, baseline, group_cols).drop("n_rows"),
            [*group_cols, "feature"],
        )
        .selectExpr(
            *_GROUP_KEYS,
            "feature",
            "n_rows",
            "distance AS feature_skew",
            "weight * deviation AS importance",
            "weight * baseline_deviation AS baseline_importance",
            "weight * abs(deviation - baseline_deviation) AS attribution_skew",
        )
    )


def deployment_metrics(
    summaries: DataFrame, baseline: Baseline, registry: DataFrame
) -> DataFrame:
    """Return feature and attribution skew and drift per deployment, day and feature as `metric`/`value` rows.

    Drift compares consecutive days of the same deployment, so a deployment's first day has no drift rows. Both
    sides of an attribution metric use the deployed model's weights.
    """
    served_summaries = summaries.filter("deployment_id IS NOT NULL")
    previous = lag(struct("day", "deviation")).over(
        Window.partitionBy("deployment_id", "feature").orderBy("day")
    )
    deviations = _weighted_deviations(served_summaries, baseline, registry)
    consecutive_days = deviations.withColumn("previous", previous).filter(
        "datediff(day, previous.day) = 1"
    )
    metrics = {
        "feature_skew": (
            feature_skew(served_summaries, baseline, _GROUP_KEYS),
            "distance",
        ),
        "feature_drift": (
            feature_drift(served_summaries, baseline.spec, _GROUP_KEYS),
            "distance",
        ),
        "attribution_skew": (
            deviations,
            "weight * abs(deviation - baseline_deviation)",
        ),
        "attribution_drift": (
            consecutive_days,
            "weight * abs(deviation - previous.deviation)",
        ),
    }
    keys = ("deployment_id", "endpoint", "model_id", "day", "feature")
    metric_dfs = (
        df.selectExpr(
            *keys, f"'{metric}' AS metric", "n_rows", f"{value_expr} AS value"
        )
        for metric, (df, value_expr) in metrics.items()
    )
    return reduce(DataFrame.unionByName, metric_dfs)
