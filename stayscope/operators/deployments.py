"""Point-in-time lookup of the deployment serving an endpoint."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead

from stayscope.operators.joins import lookup_join
from stayscope.sources.storage import is_broadcastable


def with_deployment(
    df: DataFrame,
    ts_col: str,
    deployments: DataFrame,
    model_details: DataFrame | None = None,
) -> DataFrame:
    """Add the `deployment_id` and `model_id` of the deployment active on each row's endpoint at `ts_col`, plus
    the model's columns from `model_details` if given. The added columns are null where there is no match.

    The active deployment is the latest one at or before `ts_col`; ties go to the highest `deployment_id`.
    Deployments are converted to non-overlapping validity intervals, so each row matches at most one and needs
    no deduplication. `df` is not shuffled as long as the intervals are small enough to broadcast.
    """
    endpoint_window = Window.partitionBy("endpoint").orderBy(
        "deployed_at", "deployment_id"
    )
    intervals = deployments.select(
        "endpoint",
        "deployment_id",
        "model_id",
        col("deployed_at").alias("_since"),
        lead("deployed_at").over(endpoint_window).alias("_until"),
    )
    if model_details is not None:
        intervals = intervals.join(model_details, "model_id", "left")
    is_active = expr(f"{ts_col} >= _since AND (_until IS NULL OR {ts_col} < _until)")
    return lookup_join(
        df, intervals, "endpoint", is_broadcastable(deployments), "left", is_active
    ).drop("_since", "_until")
