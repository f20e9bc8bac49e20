"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Texts are duplicates if they are identical after ASCII lowercasing; null text is treated as empty. In each
group, the row with the largest `doc_id` is retained. Null ids rank lowest, and ties on id are broken so that
exactly one row is retained.

A Misra-Gries summary finds every digest that may account for more than `hot_key_fraction` of the rows. A
second pass counts these candidates exactly and selects the row to retain for each. The result is broadcast, so
hot keys are resolved map-side. All other digests are counted with a regular shuffle, in which no task buffers
a group's rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from stayscope.llm.expressions import lower_ascii, text_or_empty
from stayscope.llm.removal import filter_retained_rows
from stayscope.operators.joins import find_hot_keys
from stayscope.sources.storage import delete_staged, materialize, stage

HOT_KEY_FRACTION = 0.001


def text_digest() -> Column:
    return sha2(lower_ascii(text_or_empty()), 256)


def _stage_digests(docs: DataFrame) -> DataFrame:
    # Staging makes the row number stable, so it can break ties between rows with the same id.
    row = struct("doc_id", monotonically_increasing_id().alias("number"))
    return stage(
        docs.select(text_digest().alias("digest"), row.alias("row")), "digests"
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        count("*").alias("size"), F.max("row").alias("winner")
    )


def _find_hot_groups(digests: DataFrame, hot_key_fraction: float) -> DataFrame:
    """Return `digest`, `size` and `winner` for groups above the threshold (fewer than `1 / hot_key_fraction` rows)."""
    candidates = materialize(find_hot_keys(digests, "digest", hot_key_fraction))
    groups = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        groups.filter(col("size") > max(1.0, hot_key_fraction * digests.count()))
    )


def mark_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `keep_id` is the id of the group's retained row. The texts are read once and never shuffled.
    """
    digests = _stage_digests(docs)
    hot_groups = broadcast(_find_hot_groups(digests, hot_key_fraction))
    cold_digests = digests.join(hot_groups, "digest", "left_anti")
    # Both sides of the join are plain scans, so rows are streamed and Spark can split a skewed partition.
    duplicate_groups = stage(
        _group_by_digest(cold_digests).filter(col("size") > 1), "copy-groups"
    )
    shuffled = cold_digests.join(duplicate_groups, "digest", "left").withColumns(
        {"size": coalesce("size", lit(1)), "winner": coalesce("winner", "row")}
    )
    resolved = digests.join(hot_groups, "digest").unionByName(shuffled)
    return resolved.select(
        col("row.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("row.number") == col("winner.number")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return the deduplicated rows with all columns. Duplicates are dropped map-side; see `filter_retained_rows`."""

    def build_key(digest: Column) -> Column:
        return struct("doc_id", digest.alias("digest"))

    marked = mark_exact_duplicates(docs, hot_key_fraction)
    keep_flags = stage(
        marked.select("doc_id", build_key(col("text_sha256")).alias("key"), "kept"),
        "verdicts",
    )
    retained = filter_retained_rows(docs, build_key(text_digest()), keep_flags)
    delete_staged(keep_flags)
    return retained
