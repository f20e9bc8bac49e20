"""Each customer's feature history as versions with validity intervals (SCD Type 2).

A *state* is a customer's row in the original table, or their last export line for a given landing time. A state
identical to the previous one does not start a new version. It is still retained, because it can start one if an
out-of-order export is later applied between the two.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from stayscope.spec import CHURN, FeatureSpec


def number_versions(states_df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Add `version_no` and `valid_to` to the states that start a version. The original row has a null `landed_at`.

    A customer has at most one state per landing time, regardless of line count, so their history fits in one task.
    """
    history_window = Window.partitionBy(spec.key).orderBy("landed_at")
    values = struct(*spec.columns)
    flagged_df = states_df.withColumn(
        "_opens", ~values.eqNullSafe(lag(values).over(history_window))
    )
    version_window = Window.partitionBy(spec.key, "_opens").orderBy("landed_at")
    is_new_version = col("_opens")
    version_cols = {
        "version_no": row_number().over(version_window),
        "valid_to": lead("landed_at").over(version_window),
    }
    return flagged_df.withColumns(
        {name: when(is_new_version, value) for name, value in version_cols.items()}
    ).drop("_opens")


def build_version_history(states_df: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Return one row per version, valid over [`valid_from`, `valid_to`). A null bound is open-ended."""
    versions_df = states_df.filter("version_no IS NOT NULL")
    return versions_df.selectExpr(
        spec.key,
        "version_no",
        "landed_at AS valid_from",
        "valid_to",
        "file_id",
        *spec.columns
    )


def snapshot_as_of(
    versions_df: DataFrame, as_of: datetime, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Return a point-in-time snapshot of the feature table."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return versions_df.filter(has_started & not_expired).select(spec.key, *spec.columns)
