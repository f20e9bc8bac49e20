"""Skew-aware joins for large tables in which one key may account for a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stayscope.functions.literals import sql_literal

# Maximum number of keys pushed down as equality predicates, so the scan reads only pages that may contain them.
MAX_POINT_LOOKUPS = 500

# Maximum number of Misra-Gries summaries merged by a single task.
MAX_SUMMARIES = 2_048


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    small: bool,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on `key` and an optional condition. Broadcast `lookup` if `small` (see `is_broadcastable`), else salt."""
    if small:
        return _join(facts, broadcast(lookup), [key], how, where)
    return salted_join(facts, lookup, key, how, where)


def build_pruning_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate that matches all `keys` and enables data skipping in files sorted by `key`."""
    key_rows = keys.select(key).take(MAX_POINT_LOOKUPS + 1)
    if len(key_rows) <= MAX_POINT_LOOKUPS:
        # Use OR, because Parquet pushdown reduces a long IN list to its min and max.
        return expr(
            " OR ".join(f"{key} = {sql_literal(value)}" for (value,) in key_rows)
            or "false"
        )
    return col(key).between(*keys.agg(F.min(key), F.max(key)).first())


def find_hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return at most 1 / `share` keys, including every non-null key with more than that share of the rows.

    `freqItems` keeps one Misra-Gries summary per task. On a large table, coalescing makes each task summarise
    many input splits, so the merge cost does not grow with the table.
    """
    summary_df = df.select(key).dropna().coalesce(MAX_SUMMARIES).freqItems([key], share)
    return summary_df.select(explode(summary_df.columns[0]).alias(key))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    where: Column | None = None,
    hot_share: float = 0.005,
) -> DataFrame:
    """Run an inner, left or anti join of two large tables, salting the hot keys of `facts` to avoid skew.

    A first pass over the join key finds every key with at least `hot_share` of the rows (at most 1 / `hot_share`
    keys). Their rows are spread across all salt values, and their `lookup` rows are replicated for each salt.
    """
    hot_keys = [value for (value,) in find_hot_keys(facts, key, hot_share).collect()]
    # Null keys never match, but an outer join keeps them, so salt them too.
    is_hot = expr(
        f"{key} IS NULL OR {key} IN ({', '.join(map(sql_literal, hot_keys)) or 'null'})"
    )
    n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Duplicate rows have the same hash, so include the source partition ID in the salt.
    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), n_salts).cast("int")
    salted = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return _join(salted, replicated, [key, "_salt"], how, where).drop("_salt")


def _join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return facts.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), keys_match & where, how
    ).drop(*key_aliases.values())
