"""As-of join for two large tables, matching each row to the previous and next change for its join key.

The tables are unioned and sorted into one timeline per key, so the cost scales with the sum of their row counts
rather than the product. Timelines are range-partitioned evenly, so a skewed key is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from stayscope.operators.ordering import with_nearest_non_null


def asof_join(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Add the structs `change_before`, the key's latest row in `changes` at or before the fact's `time_col`, and
    `change_after`, its earliest row after that. Each is null if no such row exists, and null keys never match.

    `changes` must be unique per key and time, and times must not be null. `tiebreaker` orders facts with equal times.
    For each column in `look_ahead`, `<name>_after` holds its next non-null value among facts with the same key.
    """
    change = struct(*(name for name in changes.columns if name != key)).alias("change")
    change_events = changes.filter(col(key).isNotNull()).select(
        key, time_col, change, lit(False).alias("_is_fact")
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        change_events, allowMissingColumns=True
    )
    filled = with_nearest_non_null(
        timeline,
        [key],
        [time_col, "_is_fact", tiebreaker],
        ["change"],
        ["change", *look_ahead],
    )
    return filled.filter("_is_fact").drop("_is_fact", "change")
