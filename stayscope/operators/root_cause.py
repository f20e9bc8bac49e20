"""Root cause analysis of feature alerts by traffic slice.

A slice is the set of rows sharing values in one or two dimensions: endpoint, time of day or a categorical feature.
The alerting feature is excluded as a dimension, since it would only restate the alert. A slice explains an alert
to the extent that removing it reduces the distance: it is removed from the alert day for skew, and from both days
for drift. The search greedily removes the best slice and repeats, so an alert's slices do not overlap.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    row_number,
)

from stayscope.functions.clock import epoch_hour
from stayscope.functions.features import lookup_by_ordinal
from stayscope.operators.baseline import (
    Baseline,
    bin_label,
    bin_number,
    melt,
    summarize_features,
)
from stayscope.operators.drift import (
    compare_histograms,
    drift_alerts,
    exceeds_threshold,
    feature_metrics,
)
from stayscope.operators.joins import lookup_join
from stayscope.operators.traffic import with_day
from stayscope.sources.storage import is_broadcastable, materialize
from stayscope.spec import FeatureSpec

ALL_TRAFFIC = "all traffic"
HOURS_PER_BLOCK = 6

# Large slices explain a lot through size alone, so a slice is reported only if its explained share exceeds
# its row share by at least this much.
MIN_EXCESS = 0.1

_ALERT_KEYS = ["day", "feature", "metric"]


def explain_alerts(
    traffic: DataFrame, baseline: Baseline, thresholds: DataFrame, max_slices: int = 3
) -> DataFrame:
    """Return up to `max_slices` slices for each `feature_skew` or `feature_drift` alert, in the order found.

    `distance_after` is the distance after removing this slice and all earlier ones, and `explained_share` is the
    cumulative relative reduction. The search stops once the remaining distance is within the threshold. An alert
    with no qualifying slice is a global shift: its slice is "all traffic" and both of these columns are null.
    """
    baseline = baseline.stored()
    daily_summaries = materialize(
        summarize_features(with_day(traffic), ["day"], baseline.stats)
    )
    alerts = materialize(
        drift_alerts(feature_metrics(daily_summaries, baseline), thresholds)
        .filter("alert")
        .selectExpr(*_ALERT_KEYS, "value AS distance", "threshold", "n_rows AS n_day")
    )
    histograms = _build_alert_histograms(traffic, alerts, baseline)
    unexplained = alerts.selectExpr(
        *_ALERT_KEYS, "threshold", "distance AS distance_before", "n_day AS n_before"
    )
    ranked_slices = []
    for rank in range(1, max_slices + 1):
        best_slices = materialize(
            _find_best_slices(histograms, unexplained, baseline.spec)
        )
        ranked_slices.append(best_slices.withColumn("slice_rank", lit(rank)))
        still_alerting = best_slices.filter(
            exceeds_threshold(col("distance_after"), col("threshold"))
        )
        if rank == max_slices or still_alerting.isEmpty():
            break
        is_outside_slice = F.size(array_except("slice", "traits")) > 0
        histograms = materialize(
            histograms.join(still_alerting.select(*_ALERT_KEYS, "slice"), _ALERT_KEYS)
            .filter(is_outside_slice)
            .drop("slice")
        )
        unexplained = still_alerting.selectExpr(
            *_ALERT_KEYS,
            "threshold",
            "distance_after AS distance_before",
            "n_before - n_rows AS n_before",
        )
    slices = reduce(DataFrame.unionByName, ranked_slices).drop("threshold", "n_before")
    return alerts.join(slices, _ALERT_KEYS, "left").selectExpr(
        *_ALERT_KEYS,
        "distance",
        "threshold",
        "coalesce(slice_rank, 1) AS slice_rank",
        f"coalesce(array_join(slice, ' & '), '{ALL_TRAFFIC}') AS slice",
        "coalesce(n_rows, n_day) AS n_rows",
        "coalesce(n_rows, n_day) / n_day AS row_share",
        "distance_after",
        "1 - try_divide(distance_after, distance) AS explained_share",
    )


def _slice_dimensions(spec: FeatureSpec) -> list[str]:
    return ["endpoint", "hours", *spec.coded_names]


def _build_alert_histograms(
    traffic: DataFrame, alerts: DataFrame, baseline: Baseline
) -> DataFrame:
    """Build each alert's observed (`n_rows`) and reference (`n_other`) histograms per combination of `traits`.

    `traits` holds the dimension values and is empty for baseline rows. This is the last scan of the traffic log;
    the slice search runs on these counts.
    """
    spec = baseline.spec
    dimensions = _slice_dimensions(baseline.spec)
    days_sql = "if(metric = 'feature_drift', array(day, date_sub(day, 1)), array(day))"
    alert_days = alerts.selectExpr(*_ALERT_KEYS, f"explode({days_sql}) AS served")
    features_by_day = alert_days.groupBy(col("served").alias("day")).agg(
        collect_set("feature").alias("alerting")
    )
    block_start_hour = (
        floor(pmod(epoch_hour("ts"), 24) / HOURS_PER_BLOCK) * HOURS_PER_BLOCK
    )
    alert_traffic = lookup_join(
        with_day(traffic), features_by_day, "day", is_broadcastable(alerts)
    ).withColumn("hours", block_start_hour)
    label_exprs = {name: f"coalesce(string({name}), 'null')" for name in dimensions}
    label_exprs["hours"] = (
        f"format_string('%02d-%02d', hours, hours + {HOURS_PER_BLOCK})"
    )
    traffic_counts = (
        melt(alert_traffic, ["day", "alerting", *dimensions], spec.names)
        .withColumn("feature", lookup_by_ordinal(spec.names))
        .filter("array_contains(alerting, feature)")
        .groupBy(
            col("day").alias("served"),
            "feature",
            *dimensions,
            bin_number(baseline.stats).alias("bin"),
        )
        .agg(count("*").alias("n"))
        .join(alert_days, ["served", "feature"])
        .select(
            *_ALERT_KEYS,
            array(
                *(
                    expr(
                        f"if(feature = '{name}', null, '{name}=' || {label_exprs[name]})"
                    )
                    for name in dimensions
                )
            ),
            bin_label(col("bin")),
            expr("if(served = day, n, 0)"),
            expr("if(served = day, 0, n)"),
        )
    )
    baseline_counts = alerts.filter("metric = 'feature_skew'").join(
        baseline.summaries, "feature"
    )
    histograms = traffic_counts.union(
        baseline_counts.selectExpr(*_ALERT_KEYS, "array()", "bin", "0", "n_rows")
    )
    return materialize(
        histograms.toDF(*_ALERT_KEYS, "traits", "bin", "n_rows", "n_other")
    )


def _find_best_slices(
    histograms: DataFrame, unexplained: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """For each alert, return the slice whose explained share most exceeds its row share, if any qualifies."""
    dimension_sets = [
        indices
        for size in (1, 2)
        for indices in combinations(range(len(_slice_dimensions(spec))), size)
    ]
    candidate_slices = array(
        *(array(*(get("traits", i) for i in indices)) for indices in dimension_sets)
    )
    aggregates = F.sum("n_rows").alias("n_rows"), F.sum("n_other").alias("n_other")
    slice_counts = (
        histograms.withColumn("slice", explode(candidate_slices))
        .filter("size(array_compact(slice)) = size(slice)")
        .groupBy(*_ALERT_KEYS, "slice", "bin")
        .agg(*aggregates)
    )
    total_counts = (
        slice_counts.select(*_ALERT_KEYS, "slice")
        .distinct()
        .join(histograms.groupBy(*_ALERT_KEYS, "bin").agg(*aggregates), _ALERT_KEYS)
    )
    remaining_counts = materialize(
        total_counts.unionByName(
            slice_counts.withColumns(
                {"n_rows": -slice_counts.n_rows, "n_other": -slice_counts.n_other}
            )
        )
    )
    reference_counts = remaining_counts.withColumn("n_rows", col("n_other"))
    rank_window = Window.partitionBy(*_ALERT_KEYS).orderBy(
        F.round("excess", 9).desc(), F.size("slice"), "slice"
    )
    return (
        compare_histograms(
            remaining_counts, reference_counts, ["day", "metric", "slice"], spec
        )
        .join(unexplained, _ALERT_KEYS)
        .withColumn(
            "excess", expr("n_rows / n_before - try_divide(distance, distance_before)")
        )
        .filter(col("excess") >= MIN_EXCESS)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr(
            *_ALERT_KEYS,
            "threshold",
            "slice",
            "n_before",
            "n_before - n_rows AS n_rows",
            "distance AS distance_after",
        )
    )
