"""Save and load the monitoring baseline, a directory containing the `histograms` and `profile` tables."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.model import Model
from stayscope.operators.baseline import Baseline
from stayscope.sources.storage import is_write_complete
from stayscope.sources.tables import (
    CATALOG_PREFIX,
    read_table,
    read_parquet_like,
    overwrite_table,
    require_columns,
)
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN, FeatureSpec


def save_histograms(baseline: Baseline, baseline_dir: str) -> DataFrame:
    """Save the histograms and their ranges, which are sufficient for drift checks with any model."""
    return _save(baseline.require_values().histograms(), f"{baseline_dir}/histograms")


def save_profile(baseline: Baseline, model: Model, baseline_dir: str) -> DataFrame:
    return _save(baseline.profile(model), f"{baseline_dir}/profile")


def _save(df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df.hint("rebalance"), path)
    return read_parquet_like(df.sparkSession, path, df)


def load_baseline(
    spark: SparkSession, source: str, spec: FeatureSpec = CHURN
) -> Baseline:
    """Load a baseline from its directory or histograms table, or compute one if `source` is a feature table."""
    if not source.startswith(CATALOG_PREFIX) and is_write_complete(
        spark, f"{source}/histograms"
    ):
        return Baseline.from_histograms(
            spark.read.parquet(f"{source}/histograms"), spec
        )
    df = read_table(spark, source, "baseline")
    if "deviation_sum" in df.columns:
        return Baseline.from_histograms(df, spec)
    return Baseline.of(require_columns(df, spec.names), spec)


def summary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the monitoring stream's table of daily traffic summaries, computed relative to a baseline."""
    schema = "day date, feature string, bin string, n_rows bigint, deviation_sum double, attribution_sum double"
    return VersionedTable(spark, path, schema, ["day", "feature", "bin"])
