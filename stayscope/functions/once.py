"""An optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression only once per row.

    Catalyst pushes a downstream filter below a projection by inlining the column's expression at every
    reference, so a filter on a request's status would parse its body a dozen times. Generator output is
    never inlined, so the computed value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
