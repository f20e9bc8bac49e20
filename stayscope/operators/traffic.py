"""Daily metrics on the serving log that require raw rather than binned values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
)

from stayscope.functions.clock import utc_day
from stayscope.functions.features import (
    lookup_by_ordinal,
    feature_array,
    finite_or_null,
    is_complete,
)
from stayscope.functions.literals import array_literal
from stayscope.functions.sampling import SAMPLE_RATE, SEED, in_sample
from stayscope.operators.baseline import melt
from stayscope.operators.joins import salted_join
from stayscope.operators.ordering import with_running_totals
from stayscope.sources.storage import is_broadcastable, materialize
from stayscope.spec import CHURN, FeatureSpec


def with_day(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.withColumn("day", utc_day("ts"))


def sample_log(
    log_df: DataFrame, key: str = "log_id", rate: float = SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Sample the log deterministically by key. Duplicates of a row are kept or dropped together."""
    return log_df.filter(in_sample(key, rate, seed))


def deduplicate_log(log_df: DataFrame, key: str = "log_id") -> DataFrame:
    """Deduplicate by key and add `n_deliveries`. Rows with the same key are identical, so any one can be kept.

    Also grouping by the string columns does not change the result, but lets Spark use a hash aggregate.
    """
    group_cols = [
        name
        for name, data_type in log_df.dtypes
        if name == key or data_type == "string"
    ]
    agg_exprs = [
        expr(f"first({name}) AS {name}")
        for name in log_df.columns
        if name not in group_cols
    ]
    return (
        log_df.groupBy(*group_cols)
        .agg(*agg_exprs, count("*").alias("n_deliveries"))
        .selectExpr(*log_df.columns, "n_deliveries")
    )


def training_serving_diff(
    traffic_df: DataFrame, features_df: DataFrame, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Measure training-serving skew per day and feature by comparing each customer's served and stored values."""
    served_df = traffic_df.filter(col(spec.key).isNotNull()).select(
        spec.key, utc_day("ts").alias("day"), *spec.names
    )
    stored_df = features_df.selectExpr(
        spec.key, *(f"{name} AS stored_{name}" for name in spec.names)
    )
    joined_df = salted_join(served_df, stored_df, spec.key).withColumn(
        "stored", feature_array([f"stored_{name}" for name in spec.names])
    )
    diff = col("gap")
    return (
        melt(joined_df, ["day", "stored"], spec.names)
        .withColumn("gap", col("value") - finite_or_null(expr("stored[ordinal]")))
        .groupBy("day", "ordinal")
        .agg(
            count(diff).alias("n_pairs"),
            count_if(diff == 0).alias("n_equal"),
            avg(diff).alias("mean_gap"),
            avg(F.abs(diff)).alias("mean_abs_gap"),
        )
        .select(
            "day",
            lookup_by_ordinal(spec.names).alias("feature"),
            "n_pairs",
            "n_equal",
            "mean_gap",
            "mean_abs_gap",
        )
    )


def ks_distance(
    traffic_df: DataFrame, features_df: DataFrame, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the feature table, per day and numeric feature.

    Between a day's consecutive values, its empirical CDF is constant and the baseline's is non-decreasing,
    so the maximum difference occurs at or just before one of the day's values. The baseline is therefore
    looked up only at those values instead of being replicated for every day.
    """
    names = spec.numeric_names
    grouped_traffic = melt(traffic_df, [utc_day("ts").alias("day")], names).groupBy(
        "day", "ordinal", "value"
    )
    daily_counts_df = materialize(grouped_traffic.agg(count("value").alias("n")))
    stored_df = melt(features_df, [], names).selectExpr(
        "ordinal", "value", "if(value IS NULL, 0, 1) AS m"
    )
    # Keep nulls as a zero-weight point, so a day with only missing values still gets an output row.
    points_df = stored_df.unionByName(
        daily_counts_df.selectExpr("ordinal", "value", "0 AS m")
    )
    baseline_df = with_running_totals(
        points_df.groupBy("ordinal", "value").agg(F.sum("m").alias("m")),
        ["ordinal"],
        ["value"],
        ["m"],
    ).withColumnsRenamed({"ordinal": "baseline_ordinal", "value": "baseline_value"})

    def cdf_diff(day_count: str, baseline_count: str) -> str:
        return f"abs(try_divide({day_count}, n_total) - try_divide({baseline_count}, m_total))"

    return (
        with_running_totals(daily_counts_df, ["day", "ordinal"], ["value"], ["n"])
        .join(
            baseline_df, expr("ordinal = baseline_ordinal AND value <=> baseline_value")
        )
        .groupBy("day", "ordinal")
        .agg(
            F.max("n_total").alias("n_values"),
            F.max("m_total").alias("n_baseline"),
            expr(
                f"max(greatest({cdf_diff('n_upto', 'm_upto')}, {cdf_diff('n_upto - n', 'm_upto - m')}))"
            ).alias("ks_distance"),
        )
        .select(
            "day",
            lookup_by_ordinal(names).alias("feature"),
            "n_values",
            "n_baseline",
            "ks_distance",
        )
    )


def quantile_estimates(
    traffic_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Estimate quantiles per day and numeric feature with mergeable sketches, to a rank error of 1 / `accuracy`.

    The features are aggregated in wide format: with only one group per day, Spark keeps all of a task's
    sketches in memory instead of falling back to sort-based aggregation.
    """
    quantiles = array_literal(percentile / 100 for percentile in percentiles)

    def build_sketch(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        estimates = percentile_approx(value, quantiles, accuracy)
        return struct(
            lit(name).alias("feature"),
            count(value).alias("n_values"),
            estimates.alias("estimates"),
        )

    return (
        traffic_df.groupBy(utc_day("ts").alias("day"))
        .agg(array(*map(build_sketch, spec.numeric_names)).alias("sketches"))
        .select("day", inline("sketches"))
        .selectExpr(
            "day",
            "feature",
            "n_values",
            *(
                f"estimates[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_customers(
    traffic_df: DataFrame, trailing_days: int = 7, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Estimate distinct customers per endpoint and day, both for that day and over a trailing window.

    The log is aggregated into one HyperLogLog sketch per endpoint and day (standard error 0.8%); the trailing
    estimate comes from the union of the daily sketches.
    """
    trailing_window = (
        Window.partitionBy("endpoint")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return (
        traffic_df.groupBy("endpoint", utc_day("ts").alias("day"))
        .agg(count("*").alias("n_rows"), hll_sketch_agg(spec.key, 14).alias("sketch"))
        .select(
            "endpoint",
            "day",
            "n_rows",
            hll_sketch_estimate("sketch").alias("customers_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                f"customers_{trailing_days}d"
            ),
        )
    )


def frequent_instances(
    traffic_df: DataFrame, min_percent: int = 2, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Find the instances that occur at least twice in a day and make up at least `min_percent` of its rows.

    Grouping by instance would shuffle nearly the whole log, so a first pass only counts rows in a fixed
    number of hash buckets. A frequent instance must fall in a bucket that also meets the threshold, and a
    day has at most 100 / `min_percent` such buckets. A second pass counts their instances exactly.
    """
    # Adding zero normalises -0.0 to 0.0.
    values_sql = ", ".join(f"double({name}) + 0" for name in spec.names)
    instances_df = traffic_df.filter(is_complete(spec)).select(
        utc_day("ts").alias("day"),
        expr(f"pmod(xxhash64({values_sql}), 4096)").alias("bucket"),
        expr(f"array({values_sql})").alias("features"),
    )
    is_frequent = f"n_estimate >= 2 AND 100 * n_estimate >= {int(min_percent)} * n_day"
    candidate_buckets_df = materialize(
        instances_df.groupBy("day", "bucket")
        .agg(count("*").alias("n_estimate"))
        .withColumn("n_day", F.sum("n_estimate").over(Window.partitionBy("day")))
        .filter(is_frequent)
        .drop("n_estimate")
    )
    return (
        instances_df.join(
            (
                broadcast(candidate_buckets_df)
                if is_broadcastable(candidate_buckets_df)
                else candidate_buckets_df
            ),
            ["day", "bucket"],
        )
        .groupBy("day", "features", "n_day")
        .agg(count("*").alias("n_estimate"))
        .filter(is_frequent)
    )


def value_summaries(traffic_df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Compute mergeable statistics (count, sum, min and max) of the finite values per `day` and feature."""
    return (
        melt(traffic_df, ["day"], spec.names)
        .groupBy("day", "ordinal")
        .agg(
            count("value").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .select(
            "day",
            lookup_by_ordinal(spec.names).alias("feature"),
            "n",
            "total",
            "lo",
            "hi",
        )
    )
