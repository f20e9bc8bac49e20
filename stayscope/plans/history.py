"""Jobs that build point-in-time correct training tables."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from stayscope.operators.exports import parse_export_rows, deduplicate_by_landing_time
from stayscope.operators.labelling import label_traffic, build_training_table
from stayscope.operators.versions import (
    snapshot_as_of,
    number_versions,
    build_version_history,
)
from stayscope.sources.exports import read_exports
from stayscope.sources.storage import cached, require_path, stage
from stayscope.sources.tables import (
    TRAFFIC_LOG,
    Options,
    scan_feature_table,
    overwrite_table,
    require_columns,
)
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabellingReport:
    """Counts of log rows read (including duplicates), distinct instances, and rows in the training table."""

    n_read: int
    n_instances: int
    n_trainable: int
    labelled: DataFrame = field(repr=False)


def label_served_traffic(
    spark: SparkSession,
    traffic: str,
    exports: str,
    target: str,
    file_format: str = "parquet",
    options: Options | None = None,
) -> LabellingReport:
    """Overwrite a training table with served features, labelled with the next reported churn outcome.

    Each outcome labels the customer's latest complete instance before it. `train_churn_model` can read `target`.
    """
    served_df = TRAFFIC_LOG.read(spark, traffic)
    labelled_df = stage(
        label_traffic(served_df, parse_export_rows(read_exports(spark, exports))),
        "labelled",
    )
    overwrite_table(
        build_training_table(served_df, labelled_df), target, file_format, options
    )
    report = LabellingReport(
        served_df.count(),
        *labelled_df.agg(count("*"), count_if("trainable")).first(),
        labelled_df,
    )
    log.info("Wrote %s: %s", target, report)
    return report


def _state_table(spark: SparkSession, path: str, spec: FeatureSpec) -> VersionedTable:
    lineage_ddl = "landed_at timestamp, file_id bigint, line_no bigint"
    schema = f"{spec.key} bigint, {lineage_ddl}, {spec.columns_ddl}, version_no int, valid_to timestamp"
    return VersionedTable(spark, path, schema, [spec.key, "landed_at"])


def record_feature_versions(
    spark: SparkSession,
    exports: str,
    feature_table: str,
    target: str,
    spec: FeatureSpec = CHURN,
) -> DataFrame:
    """Upsert exports into the customer feature history, which is initialised from the feature table.

    Exports may arrive out of order or more than once. Subsequent runs rewrite only the customers in their exports,
    and an interrupted run changes nothing. Returns all versions.
    """
    table = _state_table(spark, target, spec)
    version = table.next_version()
    with cached(
        deduplicate_by_landing_time(
            parse_export_rows(read_exports(spark, exports), spec), spec.columns, spec
        )
    ) as updates_df:
        if version:
            existing_df = table.read(
                narrow=lambda df: df.join(updates_df, spec.key, "left_semi")
            ).select(*updates_df.columns)
        else:
            existing_df = require_columns(
                scan_feature_table(spark, feature_table, spec), [spec.key]
            )
        states_df = deduplicate_by_landing_time(
            updates_df.unionByName(existing_df, allowMissingColumns=True),
            spec.columns,
            spec,
        )
        table.upsert(number_versions(states_df, spec), version)
    return build_version_history(table.read(), spec)


def restore_feature_table(
    spark: SparkSession,
    versions: str,
    moment: datetime,
    target: str,
    spec: FeatureSpec = CHURN,
) -> None:
    """Write a snapshot of the feature table as of `moment`, for training. A naive datetime is treated as UTC."""
    states_df = _state_table(
        spark, require_path(spark, versions, "feature versions"), spec
    ).read()
    overwrite_table(
        snapshot_as_of(
            build_version_history(states_df, spec),
            moment.replace(tzinfo=moment.tzinfo or UTC),
            spec,
        ),
        target,
    )
