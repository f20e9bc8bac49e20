"""Distribution shift in served traffic, computed from the small summaries of `baseline.summarize_features`.

*Skew* compares traffic with the baseline; *drift* compares a day with the previous calendar day. Histograms of
categorical features are compared by L-infinity distance (Breck et al., 2019), all others by Jensen-Shannon
divergence in bits (Lin, 1991). Both range from 0 to 1.

Most functions here read the summaries twice. Materialize them first so the traffic log is scanned only once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    lag,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from stayscope.functions.clock import utc_day
from stayscope.functions.features import is_complete
from stayscope.functions.scoring import probability_bin
from stayscope.model import Model
from stayscope.operators.baseline import (
    ABOVE,
    BELOW,
    MISSING,
    Baseline,
    bin_counts_by_baseline,
    compute_importances,
)
from stayscope.operators.ordering import with_streak_id
from stayscope.operators.scoring import score
from stayscope.sources.storage import materialize
from stayscope.spec import CHURN, FeatureSpec

# The alert threshold used when none is configured, and the amount by which a value must exceed a threshold.
DEFAULT_THRESHOLD = 0.1
TOLERANCE = 1e-9


def exceeds_threshold(value: Column, threshold: Column | float) -> Column:
    return coalesce(value > threshold + TOLERANCE, lit(False))


def compare_histograms(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Compute the `distance` between normalized histograms per group and feature, or null if either is empty.
    `n_rows` and `n_other` are the left and right row counts. Counts for the same bin are summed.
    """
    keys = [*group_cols, "feature"]
    bin_counts = left.selectExpr(
        *keys, "bin", "n_rows AS n_left", "0L AS n_right"
    ).unionByName(right.selectExpr(*keys, "bin", "0L AS n_left", "n_rows AS n_right"))
    histogram_window = Window.partitionBy(*keys)
    proportions = (
        # Partition by histogram so the bin aggregation, window totals and final sum share one shuffle.
        bin_counts.repartition(*keys)
        .groupBy(*keys, "bin")
        .agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
        .withColumn("p", try_divide("n_left", F.sum("n_left").over(histogram_window)))
        .withColumn("q", try_divide("n_right", F.sum("n_right").over(histogram_window)))
    )
    divergence = expr(
        "sum(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2"
    )
    # Floating-point error can push the sum slightly outside [0, 1].
    clamped = when(divergence < 0, 0.0).when(divergence > 1, 1.0).otherwise(divergence)
    distance = when(
        col("feature").isin(spec.coded_names), expr("max(abs(p - q))")
    ).otherwise(clamped)
    return proportions.groupBy(*keys).agg(
        F.sum("n_left").alias("n_rows"),
        F.sum("n_right").alias("n_other"),
        distance.alias("distance"),
    )


def _replicate_reference_bins(
    summaries: DataFrame,
    group_cols: Sequence[str],
    reference: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    """Replicate the bins of `reference` for each matching histogram in `summaries`."""
    return (
        summaries.select(*group_cols, "feature")
        .distinct()
        .join(reference.select(*join_keys, "bin", "n_rows"), join_keys)
    )


def _distance_from_reference(
    summaries: DataFrame,
    reference: DataFrame,
    group_cols: Sequence[str],
    spec: FeatureSpec,
) -> DataFrame:
    reference_bins = _replicate_reference_bins(
        summaries, group_cols, reference, ["feature"]
    )
    return compare_histograms(summaries, reference_bins, group_cols, spec).drop(
        "n_other"
    )


def feature_skew(
    summaries: DataFrame, baseline: Baseline, group_cols: Sequence[str] = ("day",)
) -> DataFrame:
    """Compute each group's distance from the baseline, per feature."""
    return _distance_from_reference(
        summaries, baseline.require_values().summaries, group_cols, baseline.spec
    )


def skew_by_baseline(
    df: DataFrame,
    histograms: DataFrame,
    baseline_col: str,
    group_cols: Sequence[str] = ("day",),
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Compute `feature_skew` against each baseline in a materialized `histograms_by_group`, scanning raw `df` once."""
    bin_counts = materialize(
        bin_counts_by_baseline(df, group_cols, histograms, baseline_col, spec)
    )
    reference_bins = _replicate_reference_bins(
        bin_counts, [baseline_col, *group_cols], histograms, [baseline_col, "feature"]
    )
    return compare_histograms(
        bin_counts, reference_bins, [baseline_col, *group_cols], spec
    ).drop("n_other")


def leave_one_out_histograms(
    summaries: DataFrame, group_cols: Sequence[str], subgroup_col: str
) -> DataFrame:
    """Build leave-one-out histograms for each subgroup: the group's totals unioned with its own negated counts."""
    keys = [*group_cols, subgroup_col]
    group_totals = summaries.groupBy(*group_cols, "feature", "bin").agg(
        F.sum("n_rows").alias("n_rows")
    )
    negated_counts = summaries.selectExpr(*keys, "feature", "bin", "-n_rows AS n_rows")
    return _replicate_reference_bins(
        summaries, keys, group_totals, [*group_cols, "feature"]
    ).unionByName(negated_counts)


def feature_drift(
    summaries: DataFrame,
    spec: FeatureSpec = CHURN,
    group_cols: Sequence[str] = ("day",),
) -> DataFrame:
    """Compute the day-over-day distance per feature. Days with no data for the previous day are omitted."""
    distances = compare_histograms(
        summaries, summaries.withColumn("day", date_add("day", 1)), group_cols, spec
    )
    return distances.filter("n_rows > 0 AND n_other > 0").withColumnRenamed(
        "n_other", "n_previous"
    )


def endpoint_skew(summaries: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Compute each endpoint's distance from all other endpoints combined, per day and feature."""
    other_endpoints = leave_one_out_histograms(summaries, ["day"], "endpoint")
    return compare_histograms(
        summaries, other_endpoints, ["day", "endpoint"], spec
    ).withColumnRenamed("n_other", "n_others")


def attribution_skew(
    summaries: DataFrame, baseline: Baseline, model: Model
) -> DataFrame:
    """Compute the absolute difference from baseline importance, per day and feature."""
    reference = compute_importances(baseline.summaries, [], model).selectExpr(
        "feature", "importance AS baseline_importance"
    )
    return (
        compute_importances(summaries, ["day"], model)
        .join(reference, "feature", "left")
        .selectExpr(
            "day",
            "feature",
            "n_rows",
            "importance",
            "baseline_importance",
            "abs(importance - baseline_importance) AS difference",
        )
    )


def attribution_drift(summaries: DataFrame, model: Model) -> DataFrame:
    """Compute the absolute day-over-day change in each feature's importance. Days following a gap are omitted."""
    previous = lag(struct("day", "importance")).over(
        Window.partitionBy("feature").orderBy("day")
    )
    return (
        compute_importances(summaries, ["day"], model)
        .withColumn("previous", previous)
        .filter("datediff(day, previous.day) = 1")
        .selectExpr(
            "day",
            "feature",
            "n_rows",
            "importance",
            "previous.importance AS previous_importance",
            "abs(importance - previous.importance) AS difference",
        )
    )


def as_metric(results: DataFrame, metric: str, value_col: str) -> DataFrame:
    return results.select(
        "day",
        "feature",
        lit(metric).alias("metric"),
        "n_rows",
        col(value_col).alias("value"),
    )


def feature_metrics(summaries: DataFrame, baseline: Baseline) -> DataFrame:
    """Return feature skew and drift as `metric`/`value` rows."""
    skew = as_metric(feature_skew(summaries, baseline), "feature_skew", "distance")
    return skew.unionByName(
        as_metric(feature_drift(summaries, baseline.spec), "feature_drift", "distance")
    )


def drift_metrics(summaries: DataFrame, baseline: Baseline, model: Model) -> DataFrame:
    """Return feature and attribution skew and drift as `metric`/`value` rows."""
    metric_dfs = [
        feature_metrics(summaries, baseline),
        as_metric(
            attribution_skew(summaries, baseline, model),
            "attribution_skew",
            "difference",
        ),
        as_metric(
            attribution_drift(summaries, model), "attribution_drift", "difference"
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def drift_alerts(
    metrics: DataFrame, thresholds: DataFrame, min_rows: int = 0
) -> DataFrame:
    """Add each metric's `threshold` and an `alert` flag.

    Days with fewer than `min_rows` rows never alert, because distances on small samples are mostly noise.
    """
    joined_df = metrics.join(
        thresholds.select("metric", "feature", "threshold"),
        ["metric", "feature"],
        "left",
    )
    return (
        joined_df.withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn(
            "alert",
            exceeds_threshold(col("value"), col("threshold"))
            & (col("n_rows") >= min_rows),
        )
        .select(*metrics.columns, "threshold", "alert")
    )


def skew_alerts(
    summaries: DataFrame, baseline: Baseline, thresholds: DataFrame
) -> DataFrame:
    """Return daily feature skew with thresholds and alert flags."""
    return drift_alerts(
        as_metric(feature_skew(summaries, baseline), "feature_skew", "distance"),
        thresholds,
    )


def alert_episodes(metrics_with_alerts: DataFrame) -> DataFrame:
    """Group one metric's consecutive alert days into episodes per feature, `ongoing` if they reach its latest day."""
    alerts = metrics_with_alerts.withColumn(
        "last_known", F.max("day").over(Window.partitionBy("feature"))
    ).filter("alert")
    return (
        with_streak_id(alerts, ["feature"], unix_date("day"))
        .groupBy("feature", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.max("value").alias("peak_distance"),
            expr("bool_or(day = last_known)").alias("ongoing"),
        )
        .drop("streak")
    )


def value_anomalies(
    summaries: DataFrame, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    """Count missing values, values outside the training range and unseen categories, per group and feature."""
    baseline_bins = baseline.summaries.select(
        "feature", "bin", lit(True).alias("known")
    )
    is_categorical = col("feature").isin(baseline.spec.coded_names)
    bin_col = col("bin")
    anomaly_conditions = {
        "n_missing": bin_col == MISSING,
        "n_below": ~is_categorical & (bin_col == BELOW),
        "n_above": ~is_categorical & (bin_col == ABOVE),
        "n_new_code": is_categorical & (bin_col != MISSING) & col("known").isNull(),
    }
    counts = [
        F.sum(when(cond, col("n_rows")).otherwise(0)).alias(name)
        for name, cond in anomaly_conditions.items()
    ]
    joined_df = summaries.join(baseline_bins, ["feature", "bin"], "left")
    return joined_df.groupBy(*group_cols, "feature").agg(
        F.sum("n_rows").alias("n_rows"), *counts
    )


def score_drift(
    traffic: DataFrame, table: DataFrame, model: Model, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Summarize the model's daily scores on traffic and their distance from its scores on the feature table."""
    # Union in the feature table with a null `day` so that a single job scores both.
    traffic_features = traffic.select(utc_day("ts").alias("day"), *spec.names)
    combined_df = traffic_features.unionByName(
        table.select(*spec.names), allowMissingColumns=True
    ).filter(is_complete(spec))
    histograms = materialize(
        score(combined_df, model)
        .groupBy(
            "day",
            lit("score").alias("feature"),
            probability_bin(col("probability_churn")).alias("bin"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum("prediction").alias("n_predicted"),
            F.sum("probability_churn").alias("probability_sum"),
        )
    )
    daily = histograms.filter("day IS NOT NULL")
    reference = histograms.filter("day IS NULL")
    means = daily.groupBy("day").agg(
        expr("sum(n_predicted) / sum(n_rows)").alias("predicted_share"),
        expr("sum(probability_sum) / sum(n_rows)").alias("mean_probability"),
    )
    distances = _distance_from_reference(daily, reference, ["day"], spec)
    return means.join(distances, "day").select(
        "day", "n_rows", "predicted_share", "mean_probability", "distance"
    )
