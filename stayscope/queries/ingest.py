"""Ingestion and data quality queries for raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscope.operators.baseline import Baseline, summarize_features
from stayscope.operators.drift import DEFAULT_THRESHOLD, exceeds_threshold, feature_skew
from stayscope.operators.exports import (
    parse_export_rows,
    header_report,
    infer_column_types,
)
from stayscope.plans import history, ingest
from stayscope.queries.inputs import get_input_paths
from stayscope.sources.exports import read_exports
from stayscope.sources.storage import materialize, make_unique_path
from stayscope.sources.tables import (
    CUSTOMER_FEATURES,
    EXPORT_FILES,
    EXPORT_LINES,
    scan_feature_table,
)
from stayscope.spec import CHURN
from stayscope.streaming.exports import feature_history, ingest_exports


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table from all valid exports, with one typed row per data line."""
    output_path = make_unique_path(spark, "feature_table")
    ingest.load_feature_table(spark, data_dir, output_path)
    return scan_feature_table(spark, output_path)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and report missing, duplicate and extra columns."""
    return header_report(read_exports(spark, data_dir))


def export_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to detect numeric columns that would be read as strings."""
    return infer_column_types(read_exports(spark, data_dir))


def export_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return export lines with an incorrect field count or an unparseable value."""
    return ingest.quarantine_bad_lines(
        spark, data_dir, make_unique_path(spark, "quarantine")
    ).drop("reason", "file_name")


def export_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each export's skew against the feature table to detect unit mismatches before loading."""
    baseline = Baseline.of(
        CUSTOMER_FEATURES.read_from(spark, data_dir)
    ).require_values()
    summaries_df = materialize(
        summarize_features(
            parse_export_rows(read_exports(spark, data_dir)),
            ["file_id"],
            baseline.stats,
        )
    )
    distances_df = feature_skew(summaries_df, baseline, ["file_id"])
    return distances_df.withColumn(
        "suspect", exceeds_threshold(col("distance"), DEFAULT_THRESHOLD)
    )


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest export record and return the merged feature table with each row's change type."""
    output_path = make_unique_path(spark, "merged_features")
    ingest.upsert_feature_table(
        spark, data_dir, CUSTOMER_FEATURES.path_in(data_dir), output_path
    )
    return (
        ingest.merged_feature_table(spark, output_path)
        .read()
        .selectExpr(CHURN.key, *CHURN.columns, "file_id", "change")
    )


def export_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return the resulting feature history."""
    output_path = make_unique_path(spark, "feature_history")
    ingest_exports(
        spark, *get_input_paths(data_dir, EXPORT_LINES, EXPORT_FILES), output_path
    ).awaitTermination()
    return feature_history(spark, output_path).read().drop("line_no")


def customer_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's features from the feature table and the exports."""
    output_path = make_unique_path(spark, "feature_versions")
    return history.record_feature_versions(
        spark, data_dir, CUSTOMER_FEATURES.path_in(data_dir), output_path
    )
