"""Save and load models.

A training run saves a *coefficient table*, one row per term in model order. A *registry* has one row per
model version, with the columns `model_id`, `created_at`, `intercept` and `w_<feature>`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from stayscope.model import Model
from stayscope.sources.storage import create_local_df, materialize
from stayscope.sources.tables import read_table, overwrite_table
from stayscope.spec import CHURN, FeatureSpec

INTERCEPT = "(intercept)"
COEFFICIENTS_SCHEMA = "ordinal int, term string, weight double"

# Coefficients are inlined as literals in the query plan. Up to this many models share one plan and one scan.
MODELS_PER_WAVE = 500


def model_terms(model: Model) -> list[tuple[int, str, float]]:
    terms = zip((*model.features, INTERCEPT), model.coefficients, strict=True)
    return [(ordinal, *term) for ordinal, term in enumerate(terms)]


def coefficient_table(spark: SparkSession, model: Model) -> DataFrame:
    return create_local_df(spark, model_terms(model), COEFFICIENTS_SCHEMA)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    overwrite_table(coefficient_table(spark, model).coalesce(1), path)


def load_model(spark: SparkSession, source: str, spec: FeatureSpec = CHURN) -> Model:
    """Load a model from a coefficient table, or the latest model from a registry. Raise an error if there
    is no model or its features do not match `spec`."""
    df = read_table(spark, source, "model")
    if "term" not in df.columns:
        return load_latest_model(df, spec)
    return model_from_terms(
        df.orderBy("ordinal").take(len(spec.features) + 2), source, spec
    )


def model_from_terms(terms: list[Row], source: str, spec: FeatureSpec = CHURN) -> Model:
    """Build a model from ordered coefficient table rows. Its features must match `spec`."""
    if not terms or terms[-1].term != INTERCEPT:
        raise ValueError(
            f"The coefficients at {source} are not {len(spec.features)} weights and an intercept"
        )
    names, weights = zip(*((row.term, row.weight) for row in terms))
    return Model(names[:-1], weights[:-1], weights[-1]).require_features(spec)


def load_latest_models(
    registry_df: DataFrame, count: int, spec: FeatureSpec = CHURN
) -> list[Model]:
    """Load up to `count` models in descending `model_id` order."""
    return [
        _model_from_registry_row(row, spec)
        for row in registry_df.orderBy(desc("model_id")).take(count)
    ]


def load_latest_model(registry_df: DataFrame, spec: FeatureSpec = CHURN) -> Model:
    models = load_latest_models(registry_df, 1, spec)
    if not models:
        raise LookupError("The registry holds no model")
    return models[0]


def evaluate_all_models(
    registry_df: DataFrame,
    evaluate_batch: Callable[[list[Model]], DataFrame],
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Apply `evaluate_batch` to all registered models in batches of bounded size and union the results."""
    results = []
    models = load_latest_models(registry_df, MODELS_PER_WAVE, spec)
    while len(models) == MODELS_PER_WAVE:
        results.append(materialize(evaluate_batch(models)))
        models = load_latest_models(
            registry_df.filter(col("model_id") < models[-1].model_id),
            MODELS_PER_WAVE,
            spec,
        )
    return reduce(DataFrame.unionByName, results, evaluate_batch(models))


def _model_from_registry_row(row: Row, spec: FeatureSpec) -> Model:
    weights = tuple(row[f"w_{name}"] for name in spec.names)
    return Model(tuple(spec.names), weights, row["intercept"], row["model_id"])
