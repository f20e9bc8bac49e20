"""Model and deployment registries for a workspace. Each run adds at most one entry to each registry."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, struct, when

from stayscope.model import Model
from stayscope.sources.storage import create_local_df
from stayscope.sources.tables import CHURN_MODELS, MODEL_DEPLOYMENTS, Table
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN


def register_models(
    spark: SparkSession,
    models: Mapping[str, Model],
    workspace: str,
    seed_source: str | None = None,
) -> dict[str, int]:
    """Add each run's model to the registry, initialised from `seed_source` if given. Return each run's `model_id`."""
    now = datetime.now(UTC)
    entries = {
        run_id: (now, model.intercept, *model.require_features(CHURN).weights)
        for run_id, model in models.items()
    }
    return _append_if_absent(spark, CHURN_MODELS, workspace, seed_source, entries)


def record_deployments(
    spark: SparkSession,
    model_ids: Mapping[str, int],
    endpoint: str,
    workspace: str,
    seed_source: str | None = None,
) -> dict[str, int]:
    """Record deployments to `endpoint` in run order, leaving the last one active. Return each run's `deployment_id`."""
    now = datetime.now(UTC)
    entries = {
        run_id: (endpoint, model_id, now) for run_id, model_id in model_ids.items()
    }
    return _append_if_absent(spark, MODEL_DEPLOYMENTS, workspace, seed_source, entries)


def _append_if_absent(
    spark: SparkSession,
    table: Table,
    workspace: str,
    seed_source: str | None,
    entries: Mapping[str, Sequence],
) -> dict[str, int]:
    """Append entries for unregistered runs, assigning the next available IDs in input order."""
    id_col = table.columns[0]
    registry = VersionedTable(
        spark, f"{workspace}/{table.name}", f"{table.schema}, run_id string", [id_col]
    )
    version = registry.next_version()
    if version == 0 and seed_source:
        existing_df = table.read(spark, seed_source).withColumn(
            "run_id", lit(None).cast("string")
        )
    else:
        existing_df = registry.read()
    matching_entries = collect_list(
        when(col("run_id").isin(list(entries)), struct("run_id", id_col))
    )
    max_id, existing_ids = existing_df.agg(
        F.max(id_col), map_from_entries(matching_entries)
    ).first()
    unregistered_runs = [run_id for run_id in entries if run_id not in existing_ids]
    new_ids = {
        run_id: new_id
        for new_id, run_id in enumerate(unregistered_runs, (max_id or 0) + 1)
    }
    if new_ids:
        rows = [
            (new_id, *entries[run_id], run_id) for run_id, new_id in new_ids.items()
        ]
        registry.replace(
            existing_df.unionByName(create_local_df(spark, rows, registry.schema)),
            version,
        )
    return {run_id: (existing_ids | new_ids)[run_id] for run_id in entries}
