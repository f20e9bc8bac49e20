"""Online learning: incrementally update a model from labelled export lines between full retraining runs."""

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.model import Model
from stayscope.operators.exports import parse_export_rows
from stayscope.operators.fitting import ModelPosterior, update_posterior
from stayscope.sources.exports import Exports
from stayscope.sources.models import COEFFICIENTS_SCHEMA, INTERCEPT, load_model
from stayscope.sources.storage import create_local_df
from stayscope.sources.versioned import VersionedTable
from stayscope.streaming.export_feed import start_export_stream
from stayscope.streaming.runner import AVAILABLE_NOW, Pace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TrainingState:
    """Training state persisted between micro-batches."""

    belief: ModelPosterior
    start_weights: tuple[float, ...]
    n_rows_seen: int = 0
    last_log_loss: float | None = None


def online_model_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the online model's coefficient table. Its path can be passed to any job as the model."""
    state_ddl = "start_weight double, n_rows_seen bigint, last_log_loss double, curvature array<double>"
    return VersionedTable(
        spark, f"{output}/model", f"{COEFFICIENTS_SCHEMA}, {state_ddl}", ["ordinal"]
    )


def update_model_online(
    spark: SparkSession,
    lines: str,
    files: str,
    model: str,
    output: str,
    memory: int = 50_000,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update a saved model with the labelled lines of each micro-batch, saving one version per batch.

    The current model acts as a prior with an effective sample size of `memory` rows, so older data decays and the
    model adapts to drift. `last_log_loss` is the loss on the latest batch, measured before training on it.
    A restart resumes from the latest version; use a new `output` after a full retraining.
    """
    base_model = load_model(spark, model)
    initial_state = _TrainingState(
        ModelPosterior(base_model, memory), base_model.coefficients
    )

    def write_batch(exports: Exports, batch_id: int) -> None:
        table = online_model_table(exports.lines.sparkSession, output)
        state = _restore_state(table, batch_id, initial_state)
        posterior, loss = update_posterior(parse_export_rows(exports), state.belief)
        if loss is not None:
            n_seen = state.n_rows_seen + posterior.n_rows - memory
            state = replace(
                state, belief=posterior, n_rows_seen=n_seen, last_log_loss=loss
            )
            log.info(
                "Batch %d had a log loss of %.4f; %d rows learnt so far",
                batch_id,
                loss,
                n_seen,
            )
        _save_state(table, batch_id, state)

    return start_export_stream(spark, lines, files, output, pace, write_batch)


def _restore_state(
    table: VersionedTable, batch_id: int, initial_state: _TrainingState
) -> _TrainingState:
    terms = (
        table.read(before=batch_id)
        .orderBy("ordinal")
        .take(len(initial_state.start_weights))
    )
    if not terms:
        return initial_state
    *weights, intercept = (term.weight for term in terms)
    curvature = (
        np.array([term.curvature for term in terms]) if terms[0].curvature else None
    )
    posterior = ModelPosterior(
        Model(initial_state.belief.model.features, tuple(weights), intercept),
        initial_state.belief.n_rows,
        curvature,
    )
    return _TrainingState(
        posterior,
        tuple(term.start_weight for term in terms),
        terms[0].n_rows_seen,
        terms[0].last_log_loss,
    )


def _save_state(table: VersionedTable, batch_id: int, state: _TrainingState) -> None:
    model = state.belief.model
    curvature = state.belief.curvature
    rows = [
        (
            ordinal,
            term,
            model.coefficients[ordinal],
            state.start_weights[ordinal],
            state.n_rows_seen,
            state.last_log_loss,
            None if curvature is None else curvature[ordinal].tolist(),
        )
        for ordinal, term in enumerate((*model.features, INTERCEPT))
    ]
    table.replace(
        create_local_df(table.spark, rows, table.schema).coalesce(1), batch_id
    )
