"""Count overlapping intervals with a sweep-line algorithm instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from stayscope.operators.ordering import with_running_totals


def with_overlap_count(
    df: DataFrame, by: Sequence[str], start: str, end: str, key: str
) -> DataFrame:
    """Add `n_open`, the number of other intervals in the row's group that are open at its `start`.

    Intervals are half-open, [start, end), so an empty one is never counted. Both bounds must be non-null and `key`
    must be unique within a group. Starts increment a running total and ends decrement it; each row reads the total
    after all changes at its timestamp. The sweep is range-partitioned, which also splits skewed timestamps.
    """
    payload_cols = [name for name in df.columns if name not in (*by, key)]

    def build_event(time_col: str, delta: int) -> Column:
        payload = when(lit(delta == 0), struct(*payload_cols))
        return struct(
            col(time_col).alias("_at"), lit(delta).alias("_step"), payload.alias("_row")
        )

    query_event = build_event(start, 0)
    events = when(
        col(end) > col(start),
        array(build_event(start, 1), build_event(end, -1), query_event),
    )
    totals_df = with_running_totals(
        df.select(*by, key, inline(events.otherwise(array(query_event)))).withColumn(
            "_reads", col("_step") == 0
        ),
        by,
        ["_at", "_reads", key],
        ["_step"],
    )
    self_overlap = f"int(_row.{end} > _row.{start})"
    return totals_df.filter("_reads").selectExpr(
        *by, key, "_row.*", f"_step_upto - {self_overlap} AS n_open"
    )
