"""Jobs that fit models to the feature table and save them."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stayscope.functions.features import is_usable
from stayscope.functions.sampling import SEED
from stayscope.model import Model
from stayscope.operators.evaluation import accuracy, compare_models
from stayscope.operators.exports import parse_export_rows
from stayscope.operators.feature_table import (
    require_non_empty,
    validate_training_data,
    find_unusable_rows,
)
from stayscope.operators.fitting import (
    MAX_ITERATIONS,
    PENALTY_C,
    fit_logistic,
    fit_segments,
)
from stayscope.operators.requests import (
    build_requests,
    build_responses,
    validate_requests,
    predict_requests,
)
from stayscope.operators.responses import check_responses
from stayscope.operators.scoring import score
from stayscope.operators.split import TEST_SIZE, stratified_split
from stayscope.sources.exports import read_exports
from stayscope.sources.models import load_model, save_model
from stayscope.sources.tables import (
    Options,
    scan_feature_table,
    read_parquet_like,
    overwrite_table,
    require_columns,
    repartition_small_scan,
)
from stayscope.spec import CHURN, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Training output. `scored` holds every usable row with its `split`, `prediction` and `probability_churn`."""

    model: Model
    converged: bool
    validation_accuracy: float
    n_read: int
    n_set_aside: int
    scored: DataFrame = field(repr=False)


@dataclass(frozen=True)
class FitReport:
    folder: str
    n_rows: int
    iterations: int
    converged: bool


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def check_training_input(
    spark: SparkSession, feature_table: str, rejects: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Report whether the feature table can be split and fitted, and write its unusable rows with their reason."""
    table = scan_feature_table(spark, feature_table, spec)
    overwrite_table(find_unusable_rows(table, spec), rejects)
    return validate_training_data(table, spec)


def train_churn_model(
    spark: SparkSession,
    feature_table: str,
    model_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    c: float = PENALTY_C,
    max_iter: int = MAX_ITERATIONS,
    spec: FeatureSpec = CHURN,
    file_format: str = "parquet",
    options: Options | None = None,
    key: Sequence[str] | None = None,
) -> TrainingResult:
    """Make a stratified split of the feature table, fit on the training rows, report accuracy and save the model.

    `file_format` and `options` must match those used to load the table. The split uses the unique `key`, which
    defaults to the table's row key if it has one. Fails if the table is empty, or if a class or either side of the
    split has fewer than two rows.
    """
    table = scan_feature_table(spark, feature_table, spec, file_format, options, key)
    counts = validate_training_data(table, spec, test_size).first()
    if not counts.n_rows:
        require_non_empty(table)
    n_unusable = counts.n_incomplete + counts.n_bad_label
    log.info("Read %d rows and set %d aside as unusable", counts.n_rows, n_unusable)

    key = [name for name in table.columns if name not in spec.columns]
    split_df = stratified_split(
        table.filter(is_usable(spec)), spec.label.name, key, test_size, seed
    )
    fit = fit_logistic(split_df.filter("split = 'train'"), spec, c, max_iter)
    scored = score(split_df, fit.model)
    validation_accuracy = (
        accuracy(scored.filter("split = 'validation'"), spec.label.name)
        .first()
        .accuracy
    )
    log.info("Validation accuracy: %.4f", validation_accuracy)
    save_model(spark, fit.model, model_dir)
    return TrainingResult(
        fit.model, fit.converged, validation_accuracy, counts.n_rows, n_unusable, scored
    )


def fit_full_model(
    spark: SparkSession,
    feature_table: str,
    models_dir: str,
    c: float = PENALTY_C,
    max_iter: int = MAX_ITERATIONS,
    spec: FeatureSpec = CHURN,
    file_format: str = "parquet",
    options: Options | None = None,
) -> FitReport:
    """Fit on all usable rows and save the coefficients in a new directory under `models_dir`."""
    fit = fit_logistic(
        scan_feature_table(spark, feature_table, spec, file_format, options),
        spec,
        c,
        max_iter,
    )
    report = FitReport(
        f"{models_dir}/{new_run_id()}", fit.n_rows, fit.passes, fit.converged
    )
    save_model(spark, fit.model, report.folder)
    log.info("Saved the model: %s", report)
    return report


def train_segment_models(
    spark: SparkSession, feature_table: str, target: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Fit a model for each tariff plan and age group, and save them in one table with their segments."""
    models = fit_segments(scan_feature_table(spark, feature_table, spec), spec=spec)
    overwrite_table(models, target)
    return read_parquet_like(spark, target, models)


def retrain_and_compare(
    spark: SparkSession,
    feature_table: str,
    exports: str,
    model: str,
    models_dir: str,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Retrain, and compare with the saved model on export rows for customers not in the feature table.

    The new model is written to its own directory; the saved model is left unchanged.
    """
    incumbent = load_model(spark, model, spec)
    known_keys = require_columns(
        scan_feature_table(spark, feature_table, spec), [spec.key]
    ).select(spec.key)
    raw_exports = read_exports(spark, exports, numbered=False)
    rows = parse_export_rows(raw_exports, spec).filter(
        col(spec.key).isNotNull() & is_usable(spec)
    )
    challenger = load_model(
        spark, fit_full_model(spark, feature_table, models_dir, spec=spec).folder, spec
    )
    # Aggregate duplicate rows before the join, so that a skewed customer key cannot overload one task.
    aggregated = rows.groupBy(spec.key, *spec.columns).agg(count("*").alias("n_copies"))
    return compare_models(
        aggregated.join(known_keys, spec.key, "left_anti"),
        incumbent,
        challenger,
        "n_copies",
        spec,
    )


def training_serving_check(
    spark: SparkSession, feature_table: str, models_dir: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Fit, save and reload a model, then send every row through the JSON serving path and validate its response.

    A row is marked `passed` if its response has status 200 and one prediction, with a 0/1 class and a probability.
    """
    model = load_model(
        spark, fit_full_model(spark, feature_table, models_dir, spec=spec).folder, spec
    )
    table = repartition_small_scan(scan_feature_table(spark, feature_table, spec))
    return serve_rows(
        table, model, [spec.key] if spec.key in table.columns else [], spec
    )


def serve_rows(
    table: DataFrame,
    model: Model | str,
    keep: Sequence[str] = (),
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Serialize each row as a JSON request, score it, and parse the response as a client would.

    `model` is a single model, or the name of a column in `keep` that holds each row's weights and intercept.
    """
    validated = validate_requests(
        build_requests(table, spec).select(*keep, "body"), spec, any_size=False
    )
    responses = build_responses(predict_requests(validated, model, spec)).select(
        *keep, "http_status", "response"
    )
    return check_responses(responses, "response", any_size=False).selectExpr(
        *keep,
        "http_status",
        "int(get(predictions, 0).prediction) AS prediction",
        "get(predictions, 0).probability_churn AS probability_churn",
        "passed AND array_size(predictions) = 1 AS passed",
    )
