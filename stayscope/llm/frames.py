"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from stayscope.functions.once import with_column_once
from stayscope.operators.joins import lookup_join
from stayscope.sources.storage import is_broadcastable, session_settings, stage

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python workers at 4 MB unless a limit is already set, and return `df` unchanged.

    Spark's default suits small rows. A batch of long texts is held in memory several times, off-heap in the JVM
    and in the worker. The limit is only available as a session setting, so this modifies the session.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, value: Column, **fields: str) -> DataFrame:
    """Evaluate an expensive struct once per row and add a column for each `column_name="field"`."""
    temp_col = unique_column_name(df, "result")
    columns = {column: col(temp_col)[field] for column, field in fields.items()}
    return with_column_once(df, temp_col, value).withColumns(columns).drop(temp_col)


def where_once(
    df: DataFrame, value: Column, condition: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows by `condition(value)`, evaluating the expensive `value` once per row."""
    temp_col = unique_column_name(df, "result")
    return (
        with_column_once(df, temp_col, value)
        .filter(condition(col(temp_col)))
        .drop(temp_col)
    )


def stage_and_clean_shuffle(
    df: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stage `df` and clean up its upstream shuffle files, which are no longer needed."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, purpose, options)


def look_up(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow rows with hot keys to `table`: a broadcast join if a count shows it is small, else a salted join.

    The salted join reads the join key of `facts` twice, so `facts` should be staged or cheap to compute.
    """
    table = stage(table, "lookup")
    return lookup_join(facts, table, key, is_broadcastable(table), how)


def keep_first_per_key(df: DataFrame, key: str, *order: Column) -> DataFrame:
    """Return the first row per key by `order`. Each task keeps only its first row per key before the shuffle."""
    rank_col = unique_column_name(df, "rank")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)
