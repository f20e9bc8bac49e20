"""Multivariate drift detection, based on how well a classifier distinguishes traffic from the baseline."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from stayscope.functions.features import is_complete
from stayscope.functions.sampling import SEED
from stayscope.operators.evaluation import area_under_curve
from stayscope.operators.traffic import deduplicate_log
from stayscope.sources.storage import materialize, session_settings, stage
from stayscope.spec import CHURN, FeatureSpec

HOLD_OUT_EVERY = 5
N_PAIRS = 3

# The estimator's binned copy of a row is about 10x its Parquet size, so partitions are sized by rows, not bytes.
ROWS_PER_TASK = 400_000


def run_adversarial_validation(
    traffic_df: DataFrame,
    table: DataFrame,
    n_trees: int = 10,
    depth: int = 6,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Score held-out traffic and baseline rows by their probability of being traffic, and add the overall `auc`.

    An AUC near 0.5 means no drift. The random forest also detects changes in feature interactions, which
    per-feature distances miss. Training takes one pass over the data per tree level.
    """
    served_df = deduplicate_log(
        traffic_df.filter(is_complete(spec)).select("log_id", *spec.names)
    )
    baseline_df = table.filter(is_complete(spec))
    combined_df = served_df.selectExpr(
        "1 AS label", "log_id AS row_id", *spec.names
    ).unionByName(
        baseline_df.selectExpr("0 AS label", f"{spec.key} AS row_id", *spec.names)
    )
    is_holdout = col("row_id") % HOLD_OUT_EVERY == 0
    # On 0/1 labels a regression forest splits as a classifier would, and predicts the fraction of traffic rows.
    estimator = RandomForestRegressor(
        predictionCol="score",
        numTrees=n_trees,
        maxDepth=depth,
        minInstancesPerNode=5,
        seed=SEED,
    )
    # The estimator caches its own binned copy, so stage the input in shared storage instead of in memory.
    combined_df = stage(
        combined_df, "origins", {"maxRecordsPerFile": str(ROWS_PER_TASK)}
    )
    interactions = _build_interaction_features(
        combined_df.filter(~is_holdout), spec.names
    )
    assembler = VectorAssembler(
        inputCols=[*spec.names, *interactions], outputCol="features"
    )
    assembled_df = assembler.transform(combined_df.withColumns(interactions))
    with session_settings(combined_df.sparkSession, _input_split_conf(combined_df)):
        predictions_df = estimator.fit(assembled_df.filter(~is_holdout)).transform(
            assembled_df.filter(is_holdout)
        )
        scored_df = materialize(predictions_df.select("label", "row_id", "score"))
    auc = area_under_curve(scored_df, [], "score", "label").first().auc
    origin = when(col("label") == 1, "traffic").otherwise("baseline")
    return scored_df.select(
        origin.alias("origin"), "row_id", "score", lit(auc).cast("double").alias("auc")
    )


def _input_split_conf(staged_df: DataFrame) -> dict[str, str]:
    """Return the Spark settings for about `ROWS_PER_TASK` rows per task; empty if there are enough partitions."""
    n_partitions = math.ceil(staged_df.count() / ROWS_PER_TASK)
    return (
        {"spark.sql.files.minPartitionNum": str(n_partitions)}
        if n_partitions > staged_df.rdd.getNumPartitions()
        else {}
    )


def _build_interaction_features(
    df: DataFrame, names: Sequence[str]
) -> dict[str, Column]:
    """Build centred products of the feature pairs whose correlation differs most between the two labels.

    Trees split on one feature at a time, so they detect drift that leaves both marginal distributions
    unchanged only by chance. The interaction term exposes it directly.
    """
    means_sql = ", ".join(f"avg({name})" for name in names)
    products_sql = ", ".join(
        f"avg(double({a}) * {b})" for a, b in combinations_with_replacement(names, 2)
    )
    class_moments = (
        df.groupBy("label")
        .agg(expr(f"array({means_sql})"), expr(f"array({products_sql})"))
        .collect()
    )
    if len(class_moments) < 2:
        return {}
    corr_diff = np.abs(
        _correlations(*class_moments[0][1:]) - _correlations(*class_moments[1][1:])
    )
    pairs = [pair for pair in combinations(range(len(names)), 2) if corr_diff[pair] > 0]
    centred = [
        col(name) - (mean_a + mean_b) / 2
        for name, mean_a, mean_b in zip(names, class_moments[0][1], class_moments[1][1])
    ]
    top_pairs = sorted(pairs, key=lambda pair: -corr_diff[pair])[:N_PAIRS]
    return {f"{names[a]}_by_{names[b]}": centred[a] * centred[b] for a, b in top_pairs}


def _correlations(means: list[float], mean_products: list[float]) -> np.ndarray:
    """Compute the upper triangle of the correlation matrix, with NaN for features that are constant or overflow."""
    moments = np.zeros((len(means), len(means)))
    moments[np.triu_indices(len(means))] = mean_products
    with np.errstate(all="ignore"):
        covariances = moments - np.outer(means, means)
        stddevs = np.sqrt(np.diag(covariances))
        correlations = covariances / np.outer(stddevs, stddevs)
    return np.where(
        np.isfinite(correlations) & np.isfinite(np.outer(stddevs, stddevs)),
        correlations,
        np.nan,
    )
