"""Evaluation queries for registered models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import evaluation
from stayscope.operators.scoring import live_accuracy, shadow_comparison
from stayscope.queries.inputs import load_newest_model, read_input_tables
from stayscope.sources.models import evaluate_all_models, load_latest_models
from stayscope.sources.storage import create_local_df
from stayscope.sources.tables import (
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    MODEL_DEPLOYMENTS,
    TRAFFIC_LOG,
)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered model's accuracy on the labelled feature table."""
    features_df, registry_df = read_input_tables(
        spark, data_dir, CUSTOMER_FEATURES, CHURN_MODELS
    )
    return evaluate_all_models(
        registry_df, partial(evaluation.accuracy_by_model, features_df)
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and log loss, which are more informative than accuracy under class imbalance."""
    features_df, registry_df = read_input_tables(
        spark, data_dir, CUSTOMER_FEATURES, CHURN_MODELS
    )
    return evaluate_all_models(
        registry_df, partial(evaluation.auc_by_model, features_df)
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model's predicted probabilities with the observed churn rate per bin."""
    features_df, registry_df = read_input_tables(
        spark, data_dir, CUSTOMER_FEATURES, CHURN_MODELS
    )
    return evaluate_all_models(
        registry_df, partial(evaluation.calibration, features_df)
    )


def confusion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion matrix by tariff plan and age group."""
    return evaluation.confusion_matrix(
        CUSTOMER_FEATURES.read_from(spark, data_dir), load_newest_model(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted churners and true positives at each probability threshold."""
    return evaluation.cutoff_sweep(
        CUSTOMER_FEATURES.read_from(spark, data_dir), load_newest_model(spark, data_dir)
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain for each churn risk decile."""
    return evaluation.decile_lift(
        CUSTOMER_FEATURES.read_from(spark, data_dir), load_newest_model(spark, data_dir)
    )


def model_shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the traffic log through the latest and previous models and compare their predictions."""
    traffic_df, registry_df = read_input_tables(
        spark, data_dir, TRAFFIC_LOG, CHURN_MODELS
    )
    models = load_latest_models(registry_df, 2)
    if len(models) < 2:
        count_fields = "n_rows bigint, n_to_churn bigint, n_to_stay bigint"
        return create_local_df(
            spark,
            [],
            f"day date, endpoint string, {count_fields}, mean_gap double, max_gap double",
        )
    return shadow_comparison(traffic_df, *models)


def live_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's daily accuracy on serving traffic, using labels from the feature table."""
    return live_accuracy(
        *read_input_tables(
            spark,
            data_dir,
            TRAFFIC_LOG,
            CUSTOMER_FEATURES,
            MODEL_DEPLOYMENTS,
            CHURN_MODELS,
        )
    )
