"""Queries that score customers and logged traffic and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import risk
from stayscope.operators.baseline import compute_feature_stats
from stayscope.operators.scoring import score_as_deployed
from stayscope.plans import serving
from stayscope.queries.inputs import (
    load_newest_model,
    get_input_paths,
    read_input_tables,
)
from stayscope.sources.storage import make_unique_path
from stayscope.sources.tables import (
    CHURN_MODELS,
    CUSTOMER_FEATURES,
    MODEL_DEPLOYMENTS,
    TRAFFIC_LOG,
)
from stayscope.streaming.flips import read_current_flips, signal_flips
from stayscope.streaming.traffic import latest_scores_table, track_latest_scores


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's class and churn probability with the latest model."""
    features_path, registry_path = get_input_paths(
        data_dir, CUSTOMER_FEATURES, CHURN_MODELS
    )
    return serving.score_customers(
        spark, features_path, registry_path, make_unique_path(spark, "scores")
    )


def churn_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected churners and value at risk by tariff plan and age group."""
    return risk.risk_by_segment(
        CUSTOMER_FEATURES.read_from(spark, data_dir), load_newest_model(spark, data_dir)
    )


def top_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by expected loss for each tariff plan and age group."""
    return risk.top_customers_by_expected_loss(
        CUSTOMER_FEATURES.read_from(spark, data_dir), load_newest_model(spark, data_dir)
    )


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to each customer's log-odds, relative to the average customer."""
    features_df = CUSTOMER_FEATURES.read_from(spark, data_dir)
    return risk.feature_attributions(
        features_df,
        load_newest_model(spark, data_dir),
        compute_feature_stats(features_df),
    )


def top_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three top contributing features for each customer predicted to churn."""
    features_df = CUSTOMER_FEATURES.read_from(spark, data_dir)
    return risk.churn_reasons(
        features_df,
        load_newest_model(spark, data_dir),
        compute_feature_stats(features_df),
    )


def score_traffic_as_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged instance with the model deployed to its endpoint at request time."""
    traffic_df, deployments_df, registry_df = read_input_tables(
        spark, data_dir, TRAFFIC_LOG, MODEL_DEPLOYMENTS, CHURN_MODELS
    )
    scored_df = score_as_deployed(traffic_df, "ts", deployments_df, registry_df)
    return scored_df.select(
        "log_id", "deployment_id", "model_id", "prediction", "probability_churn"
    ).distinct()


def latest_score_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest score from the traffic stream and return the resulting table."""
    output_path = make_unique_path(spark, "latest_scores")
    track_latest_scores(
        spark, *get_input_paths(data_dir, TRAFFIC_LOG, CHURN_MODELS), output_path
    ).awaitTermination()
    return latest_scores_table(spark, output_path).read()


def churn_flip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each customer's predicted class from the traffic stream."""
    output_path = make_unique_path(spark, "flips")
    signal_flips(
        spark, *get_input_paths(data_dir, TRAFFIC_LOG, CHURN_MODELS), output_path
    ).awaitTermination()
    return read_current_flips(spark, output_path)
