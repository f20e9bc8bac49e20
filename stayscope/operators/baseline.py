"""Build a monitoring baseline from the feature table and summarize features against it.

Categorical (`coded`) features have one bin per value. Other features have ten equal-width bins over the baseline's
range, plus an underflow bin (-1) and an overflow bin (10). Non-finite values go into the "missing" bin.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from stayscope.functions.features import (
    lookup_by_ordinal,
    feature_array,
    finite_or_null,
)
from stayscope.functions.literals import array_literal
from stayscope.model import Model
from stayscope.operators.joins import lookup_join
from stayscope.sources.storage import is_broadcastable, create_local_df, materialize
from stayscope.spec import CHURN, FeatureSpec

N_BINS = 10
MISSING = "missing"
BELOW, ABOVE = "-1", str(N_BINS)


@dataclass(frozen=True)
class FeatureStats:
    """Count, range and mean of each feature's finite values, in feature order. Undefined statistics are None."""

    spec: FeatureSpec
    n_rows: int
    n_finite: tuple[int, ...]
    lo: tuple[float | None, ...]
    hi: tuple[float | None, ...]
    mean: tuple[float | None, ...]

    def require_values(self) -> "FeatureStats":
        """Raise ValueError if a feature has no finite values to define its bin range."""
        empty_features = [
            name
            for name, count in zip(self.spec.names, self.n_finite, strict=True)
            if not count
        ]
        if empty_features:
            raise ValueError(f"The baseline has no finite value for {empty_features}")
        return self


def melt(
    df: DataFrame, id_cols: Sequence[str | Column], names: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with its `ordinal` in `names` and `value` (null if not finite)."""
    melted = df.select(
        *id_cols, posexplode(feature_array(names)).alias("ordinal", "value")
    )
    return melted.withColumn("value", finite_or_null(col("value")))


def compute_feature_stats(df: DataFrame, spec: FeatureSpec = CHURN) -> FeatureStats:
    """Compute feature statistics in a single scan, collecting one row per feature."""
    aggregates = (
        F.count("*"),
        F.count("value"),
        F.min("value"),
        F.max("value"),
        avg("value"),
    )
    stats = {
        row[0]: row[1:]
        for row in melt(df, [], spec.names)
        .groupBy("ordinal")
        .agg(*aggregates)
        .collect()
    }
    n_rows, n_finite, lo, hi, mean = zip(
        *(stats.get(i, (0, 0, None, None, None)) for i in range(len(spec.names)))
    )
    # Floating-point error can push the mean of a constant feature slightly outside its range, so clamp it.
    mean = tuple(
        None if m is None else min(max(m, low), high)
        for m, low, high in zip(mean, lo, hi, strict=True)
    )
    return FeatureStats(spec, n_rows[0], n_finite, lo, hi, mean)


def attribution(model: Model, stats: FeatureStats) -> Column:
    """Return each melted value's contribution to the margin, relative to the baseline mean."""
    weights = map(float, model.require_features(stats.spec).weights)
    return lookup_by_ordinal(weights) * (col("value") - lookup_by_ordinal(stats.mean))


def bin_number(stats: FeatureStats) -> Column:
    """Return each melted value's bin number, or null if the value is missing."""
    return _bin_in_range(
        lookup_by_ordinal(stats.lo), lookup_by_ordinal(stats.hi), stats.spec
    )


def _bin_in_range(lo: Column, hi: Column, spec: FeatureSpec) -> Column:
    value = col("value")
    return (
        when(
            value.isNull() | lookup_by_ordinal(field.coded for field in spec.features),
            value,
        )
        .when(value < lo, -1)
        .when(value > hi, N_BINS)
        .when(value == lo, 0)
        .otherwise(least(floor(N_BINS * (value - lo) / (hi - lo)), lit(N_BINS - 1)))
    )


def bin_label(number: Column) -> Column:
    as_int = number.try_cast("bigint")
    return coalesce(
        when(as_int == number, as_int.cast("string")),
        number.cast("string"),
        lit(MISSING),
    )


def summarize_features(
    df: DataFrame, by: Sequence[str], stats: FeatureStats
) -> DataFrame:
    """Compute `n_rows` and `deviation_sum` (total absolute deviation from the baseline mean) per group, feature
    and non-empty bin. Summaries are additive, so each task shuffles only its partial aggregates.
    """
    mean = lookup_by_ordinal(stats.mean)
    deviation = F.abs(coalesce("value", mean) - mean)
    return (
        melt(df, by, stats.spec.names)
        .groupBy(*by, "ordinal", bin_number(stats).alias("bin"))
        .agg(F.count("*").alias("n_rows"), F.sum(deviation).alias("deviation_sum"))
        .withColumns(
            {
                "feature": lookup_by_ordinal(stats.spec.names),
                "bin": bin_label(col("bin")),
            }
        )
        .select(*by, "feature", "bin", "n_rows", "deviation_sum")
    )


def attribution_sum(model: Model) -> Column:
    """Return the sum of absolute attributions for each summary row. Summaries can be reused across models."""
    weights = map_from_arrays(
        array_literal(model.features), array_literal(map(float, model.weights))
    )
    return F.abs(weights[col("feature")]) * col("deviation_sum")


def compute_importances(
    summaries: DataFrame, by: Sequence[str], model: Model
) -> DataFrame:
    """Compute the total row count and the mean absolute attribution of finite values, per group and feature."""
    n_finite = F.sum(when(col("bin") != MISSING, col("n_rows")))
    return summaries.groupBy(*by, "feature").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum(attribution_sum(model)) / n_finite).alias("importance"),
    )


@dataclass(frozen=True)
class Baseline:
    """The feature table's statistics and summaries, used as the reference for monitoring traffic."""

    stats: FeatureStats
    summaries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, spec: FeatureSpec = CHURN) -> "Baseline":
        stats = compute_feature_stats(df, spec)
        return cls(stats, summarize_features(df, [], stats))

    @property
    def spec(self) -> FeatureSpec:
        return self.stats.spec

    def require_values(self) -> "Baseline":
        self.stats.require_values()
        return self

    def stored(self) -> "Baseline":
        """Return a copy with materialized summaries, for plans that use them more than once."""
        return Baseline(self.stats, materialize(self.summaries))

    def ranges(self) -> DataFrame:
        stats = self.stats
        rows = [
            (field.name, field.coded, n_finite, stats.n_rows - n_finite, *metrics)
            for field, n_finite, *metrics in zip(
                self.spec.features, stats.n_finite, stats.lo, stats.hi, stats.mean
            )
        ]
        schema = "feature string, coded boolean, n_finite bigint, n_missing bigint, lo double, hi double, mean double"
        return create_local_df(self.summaries.sparkSession, rows, schema)

    def profile(self, model: Model) -> DataFrame:
        """Return one row per feature with its counts, range, mean and importance under `model`."""
        return self.ranges().join(
            compute_importances(self.summaries, [], model).drop("n_rows"),
            "feature",
            "left",
        )

    def histograms(self) -> DataFrame:
        """Return the summaries with each bin's `share` of the rows and its feature's statistics."""
        shares = self.summaries.withColumn("share", col("n_rows") / self.stats.n_rows)
        return shares.join(self.ranges(), "feature")

    @classmethod
    def from_histograms(
        cls, histograms: DataFrame, spec: FeatureSpec = CHURN
    ) -> "Baseline":
        """Restore a baseline from its saved histograms, without scanning the feature table again."""
        histograms = histograms.filter(col("feature").isin(spec.names))
        stat_cols = ("n_finite", "lo", "hi", "mean")
        by_feature = {
            row.feature: row
            for row in histograms.select("feature", "n_missing", *stat_cols)
            .distinct()
            .collect()
        }
        if len(by_feature) < len(spec.names):
            raise ValueError(
                f"The saved baseline lacks {[name for name in spec.names if name not in by_feature]}"
            )
        rows = [by_feature[name] for name in spec.names]
        columns = (tuple(row[stat_col] for row in rows) for stat_col in stat_cols)
        stats = FeatureStats(spec, rows[0].n_finite + rows[0].n_missing, *columns)
        return cls(
            stats, histograms.select("feature", "bin", "n_rows", "deviation_sum")
        )


def histograms_by_group(
    df: DataFrame, group_col: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Compute `Baseline.histograms` separately for each group, using two scans in total."""
    return histograms_from_counts(
        melt(df, [group_col], spec.names).withColumn("n", lit(1)), group_col, spec
    )


def histograms_from_counts(
    value_counts: DataFrame, group_col: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Like `histograms_by_group`, but from melted rows with a frequency column `n`."""
    n_finite = expr("sum(if(value IS NULL, 0, n))")
    mean = try_divide(expr("sum(n * value)"), n_finite)
    group_stats = value_counts.groupBy(group_col, col("ordinal").alias("place")).agg(
        n_finite.alias("n_finite"),
        expr("sum(if(value IS NULL, n, 0))").alias("n_missing"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        least(greatest(mean, F.min("value")), F.max("value")).alias("mean"),
    )
    ranges = materialize(group_stats)
    return (
        lookup_join(
            value_counts,
            ranges,
            group_col,
            is_broadcastable(ranges),
            where=expr("ordinal = place"),
        )
        .groupBy(
            *ranges.columns,
            "ordinal",
            _bin_in_range(col("lo"), col("hi"), spec).alias("bin"),
        )
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(n * abs(coalesce(value, mean) - mean))").alias("deviation_sum"),
        )
        .withColumns(
            {
                "feature": lookup_by_ordinal(spec.names),
                "coded": lookup_by_ordinal(field.coded for field in spec.features),
                "bin": bin_label(col("bin")),
                "share": expr("n_rows / (n_finite + n_missing)"),
            }
        )
        .drop("place", "ordinal")
    )


def bin_counts_by_baseline(
    df: DataFrame,
    by: Sequence[str],
    histograms: DataFrame,
    group_col: str,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Compute `n_rows` per `by`, feature and bin, using each group's ranges from a stored `histograms_by_group` result.

    Baselines often share a feature's range, so rows are binned once per distinct range rather than once per baseline.
    """
    range_cols = ["feature", "lo", "hi"]
    ranges = histograms.select(group_col, *range_cols).distinct()
    distinct_ranges = materialize(ranges.select(range_cols).distinct())
    melted = melt(df, by, spec.names).withColumn(
        "feature", lookup_by_ordinal(spec.names)
    )
    binned = (
        lookup_join(
            melted, distinct_ranges, "feature", is_broadcastable(distinct_ranges)
        )
        .groupBy(
            *by, *range_cols, _bin_in_range(col("lo"), col("hi"), spec).alias("bin")
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return binned.join(ranges, range_cols).select(
        group_col, *by, "feature", bin_label(col("bin")).alias("bin"), "n_rows"
    )
