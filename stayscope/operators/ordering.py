"""Skew-aware window operations for groups that may be too large for one task.

If one group holds a third of the table, a window partitioned only by group sends all of it to one task.
These operators split the rows into range partitions of about equal size instead. Each range gets a boundary
row that summarises all preceding rows in its group, so a window over that range alone gives exact results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stayscope.sources.storage import materialize


def _range_partition(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Spark's fast prefix sort covers only the first key. For the downstream window that is the group key,
    # which is constant in a large group's ranges. Pre-sorting by `order` makes the window's sort cheap.
    partitioned_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*order)
    # Spark resamples the range boundaries for every plan, so materialize the partitions before reusing them.
    return materialize(partitioned_df.withColumn("_range", spark_partition_id()))


def _with_boundary_rows(partitioned_df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Add the boundary rows and give each range its own partition. Hash partitioning would co-locate some ranges."""
    combined_df = partitioned_df.unionByName(boundary_df, allowMissingColumns=True)
    # Use at least two partitions, so small and large tables get the same query plan.
    return combined_df.repartitionById(
        max(2, partitioned_df.rdd.getNumPartitions()), "_range"
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """For each count column, add `<count>_upto`, its cumulative sum within the group including the current
    row, and `<count>_total`, its sum over the whole group.

    `order` is ascending and must be unique within a group: aggregate ties first, or append a tie-breaker key.
    """
    if not by:
        return with_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order, count_cols
        ).drop("_all")
    partitioned_df = _range_partition(df, by, order)
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *by,
            "_range",
            lit(True).alias("_carried"),
            *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_upto": F.sum(name).over(running_window) for name in count_cols}
    totals |= {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in count_cols
    }
    combined_df = _with_boundary_rows(partitioned_df, boundary_df).withColumns(totals)
    return combined_df.filter("_carried IS NULL").drop("_carried", "_range")


def with_rank(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `rank`, the 1-based row number within the group, and `group_size`."""
    ranked_df = with_running_totals(
        df.withColumn("_one", lit(1)), by, order, ["_one"]
    ).drop("_one")
    return ranked_df.withColumnsRenamed(
        {"_one_upto": "rank", "_one_total": "group_size"}
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `order` and `columns` from the preceding row in the group, or null."""
    partitioned_df = _range_partition(df, by, order).withColumn(
        "_row", struct(*order, *columns)
    )
    boundary_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.max("_row").alias("_row"))
        .withColumns(
            {
                "_row": lag("_row").over(Window.partitionBy(*by).orderBy("_range")),
                "_carried": lit(True),
            }
        )
        .filter("_row IS NOT NULL")
    )
    window = Window.partitionBy(*by, "_range").orderBy(
        desc_nulls_last("_carried"), *order
    )
    lagged_df = _with_boundary_rows(partitioned_df, boundary_df).withColumn(
        "previous", lag("_row").over(window)
    )
    return lagged_df.filter("_carried IS NULL").drop("_carried", "_range", "_row")


def with_nearest_non_null(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    before: Sequence[str],
    after: Sequence[str],
) -> DataFrame:
    """Add `<name>_before`, the nearest preceding non-null value in the group, for each column in `before`, and
    `<name>_after`, the nearest following one, for each column in `after`. `order` must be unique within a group.
    """
    partitioned_df = _range_partition(df, by, order)

    def build_fill_exprs(
        names: Sequence[str], suffix: str, window: WindowSpec
    ) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"{name}{suffix}": last(name, ignorenulls=True).over(preceding_window)
            for name in names
        }

    def build_boundary(
        names: Sequence[str], agg_fn: Callable[[str, Column], Column], side: int
    ) -> DataFrame:
        """Build one row per group and range with the nearest values from preceding (-1) or following (1) ranges."""
        edge_aggs = (
            agg_fn(name, when(col(name).isNotNull(), struct(*order))).alias(name)
            for name in names
        )
        window = Window.partitionBy(*by).orderBy(col("_range") * -side)
        fill_df = (
            partitioned_df.groupBy(*by, "_range")
            .agg(*edge_aggs)
            .withColumns(build_fill_exprs(names, "", window))
        )
        return fill_df.dropna("all", subset=list(names)).withColumn("_side", lit(side))

    boundary_df = build_boundary(before, max_by, -1).unionByName(
        build_boundary(after, min_by, 1), allowMissingColumns=True
    )
    range_window = Window.partitionBy(*by, "_range")
    sort_cols = ["_side", *order]
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
    return (
        _with_boundary_rows(partitioned_df.withColumn("_side", lit(0)), boundary_df)
        .withColumns(
            build_fill_exprs(before, "_before", range_window.orderBy(*sort_cols))
        )
        .withColumns(
            build_fill_exprs(
                after, "_after", range_window.orderBy(*map(desc, sort_cols))
            )
        )
        .filter("_side = 0")
        .drop("_side", "_range")
    )


def with_streak_id(df: DataFrame, by: Sequence[str], period_index: Column) -> DataFrame:
    """Add `streak`, an ID shared by consecutive periods within a group (gaps and islands).

    Intended for one row per day or hour, so the date range bounds the group size.
    """
    return df.withColumn(
        "streak",
        period_index - row_number().over(Window.partitionBy(*by).orderBy(period_index)),
    )
