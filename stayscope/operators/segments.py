"""Reports by customer segment, with subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, when

from stayscope.sources.storage import create_local_df

ALL = "all"


def segment_totals(
    df: DataFrame,
    segment_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    every_direction: bool = False,
) -> DataFrame:
    """Compute additive aggregates per segment, casting codes to strings and labeling rolled-up columns "all".

    Subtotals use `rollup`, or `cube` if `every_direction` is set. They are computed from the pre-aggregated
    segments to avoid expanding the input rows. The grand total is returned even for empty input.
    The segment columns must not contain nulls.
    """
    per_segment = df.groupBy(*segment_cols).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in per_segment.dtypes)
    padded = per_segment.unionByName(
        create_local_df(
            df.sparkSession,
            [(*[None] * len(segment_cols), *[0] * len(aggregates))],
            schema,
        )
    )
    grouped = (
        padded.cube(*segment_cols) if every_direction else padded.rollup(*segment_cols)
    )
    labels = [
        when(grouping(name) == 1, ALL).otherwise(col(name).cast("string"))
        for name in segment_cols
    ]
    totals = grouped.agg(
        array(*labels).alias("labels"),
        *(F.sum(name).alias(name) for name in aggregates),
    )
    labeled_totals = totals.selectExpr(
        *(f"labels[{i}] AS {name}" for i, name in enumerate(segment_cols)), *aggregates
    )
    return labeled_totals.dropna(subset=list(segment_cols))
