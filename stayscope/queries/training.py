"""Queries for training data preparation, model training and releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayscope.operators import split
from stayscope.operators.feature_table import assemble_features, table_summary
from stayscope.operators.fitting import cross_validate
from stayscope.plans import history, retraining, training
from stayscope.plans.gated_releases import release_each_export
from stayscope.plans.release import release
from stayscope.queries.inputs import get_input_paths
from stayscope.sources.models import COEFFICIENTS_SCHEMA
from stayscope.sources.storage import make_unique_path
from stayscope.sources.tables import (
    ALERT_THRESHOLDS,
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    EXPORT_FILES,
    EXPORT_LINES,
    MODEL_DEPLOYMENTS,
    TRAFFIC_LOG,
    scan_feature_table,
)
from stayscope.streaming.learning import online_model_table, update_model_online


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the data type, row count and missing values of each feature table column."""
    return table_summary(scan_feature_table(spark, CUSTOMER_FEATURES.path_in(data_dir)))


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feature table can be split and trained on, and report row counts by category."""
    return training.check_training_input(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "unusable")
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the usable rows into ordered feature vectors and labels."""
    return assemble_features(CUSTOMER_FEATURES.read_from(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled customers 80/20, stratified by class."""
    labels_df = CUSTOMER_FEATURES.read_from(spark, data_dir).select(
        "customer_id", "churn"
    )
    return split.stratified_split(labels_df, "churn", ["customer_id"])


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each usable customer's split and score, with the validation accuracy."""
    run = training.train_churn_model(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "model")
    )
    accuracy = lit(run.validation_accuracy).alias("validation_accuracy")
    return run.scored.select(
        "customer_id", "churn", "split", "prediction", "probability_churn", accuracy
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the full feature table and return its saved coefficients."""
    report = training.fit_full_model(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "models")
    )
    return spark.read.schema(COEFFICIENTS_SCHEMA).parquet(report.folder)


def penalty_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation loss and accuracy for four regularisation strengths."""
    return cross_validate(CUSTOMER_FEATURES.read_from(spark, data_dir))


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model for each tariff plan and age group."""
    return training.train_segment_models(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "segments")
    )


def retrain_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with the latest saved model on exported customers not in the feature table."""
    features_path, registry_path = get_input_paths(
        data_dir, CUSTOMER_FEATURES, CHURN_MODELS
    )
    return training.retrain_and_compare(
        spark, features_path, data_dir, registry_path, make_unique_path(spark, "models")
    )


def training_serving_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload a model, score each customer through the JSON serving path and validate the predictions."""
    return training.training_serving_check(
        spark, CUSTOMER_FEATURES.path_in(data_dir), make_unique_path(spark, "models")
    )


def release_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end release from the exports and return the loaded rows scored by the new model."""
    registry_path, deployments_path = get_input_paths(
        data_dir, CHURN_MODELS, MODEL_DEPLOYMENTS
    )
    return release(
        spark,
        data_dir,
        make_unique_path(spark, "release"),
        "churn-prediction",
        registry_path,
        deployments_path,
    )


def online_model_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's coefficients before and after online learning on the streamed export lines."""
    output_path = make_unique_path(spark, "online_model")
    update_model_online(
        spark,
        *get_input_paths(data_dir, EXPORT_LINES, EXPORT_FILES, CHURN_MODELS),
        output_path
    ).awaitTermination()
    return online_model_table(spark, output_path).read().drop("curvature")


def gated_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a release per export using an ORC feature store. Return each outcome and, if deployed, its scored lines."""
    registry_path, deployments_path = get_input_paths(
        data_dir, CHURN_MODELS, MODEL_DEPLOYMENTS
    )
    workspace = make_unique_path(spark, "releases")
    return release_each_export(
        spark,
        data_dir,
        workspace,
        "churn-prediction",
        "orc",
        None,
        registry_path,
        deployments_path,
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily skew alerts and their outcomes, plus each usable customer's new score on retraining days."""
    traffic_path, features_path, registry_path, thresholds_path = get_input_paths(
        data_dir, TRAFFIC_LOG, CUSTOMER_FEATURES, CHURN_MODELS, ALERT_THRESHOLDS
    )
    return retraining.retrain_on_drift(
        spark,
        traffic_path,
        data_dir,
        features_path,
        registry_path,
        make_unique_path(spark, "retraining"),
        thresholds_path,
    )


def label_served_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served instance to its point-in-time and next reported churn labels, and flag trainable rows."""
    output_path = make_unique_path(spark, "retraining_table")
    return history.label_served_traffic(
        spark, TRAFFIC_LOG.path_in(data_dir), data_dir, output_path
    ).labelled
