"""Exact percentiles per group. Spark's built-in `percentile` buffers all of a group's values in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, try_divide

from stayscope.operators.ordering import with_running_totals
from stayscope.sources.storage import materialize

# Groups with up to this many distinct values are sorted in one task. Larger groups are range-partitioned.
LOCAL_SORT_VALUES = 200_000


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with `n_values`, `least`, `mean` and `greatest` of the non-null values and,
    for each name in `quantiles`, the linearly interpolated value at position q·(n − 1).

    Each entry in `count_conditions` adds a count of matching rows in the same pass, including rows with null values.
    """
    count_conditions = count_conditions or {}
    counts_df = df.groupBy(*by, value).agg(
        count(value).alias("n"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return (
        _with_positions(materialize(counts_df), by, value)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            F.min(value).alias("least"),
            try_divide(F.sum(col(value) * col("n")), F.sum("n")).alias("mean"),
            F.max(value).alias("greatest"),
            *(
                _interpolate_quantile(value, quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )


def _with_positions(counts_df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add `n_upto` and `n_total` like `with_running_totals`, but range-partition only large groups to limit cost."""
    counts_df = counts_df.withColumn("_group", struct(lit(0).alias("_all"), *by))
    large_groups_df = (
        counts_df.groupBy("_group")
        .count()
        .filter(col("count") > LOCAL_SORT_VALUES)
        .select("_group")
    )
    group_window = Window.partitionBy(*by or ["_group"])
    totals = {
        "n_upto": F.sum("n").over(group_window.orderBy(value)),
        "n_total": F.sum("n").over(group_window),
    }
    if large_groups_df.isEmpty():
        return counts_df.withColumns(totals)
    large_totals_df = with_running_totals(
        counts_df.join(large_groups_df, "_group", "left_semi"), by, [value], ["n"]
    )
    return (
        counts_df.join(large_groups_df, "_group", "left_anti")
        .withColumns(totals)
        .unionByName(large_totals_df)
    )


def _interpolate_quantile(value: str, quantile: float) -> Column:
    # Keep the position as an exact fraction: in floating point, 0.95·(n − 1) can round to just under an
    # integer, so a percentile that is exactly at a threshold would fall below it.
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not {quantile}")
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    position = f"{numerator} * (n_total - 1)"
    lower = f"min(if(n_upto > {position} div {denominator}, {value}, null))"
    upper = f"min(if(n_upto > ({position} + {denominator - 1}) div {denominator}, {value}, null))"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({position} % {denominator}) / {denominator})"
    )
