"""Remove boilerplate lines that occur in many documents from the same host.

Lines are compared ignoring case, digits, punctuation and whitespace, so footers that differ only by date still
match. Lines without letters are never removed. Document counts are deduplicated by text, since a mirrored page
would otherwise lose all its lines. Rows with a null host are grouped as a single host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from stayscope.llm.expressions import index_range, let, text_or_empty
from stayscope.llm.frames import look_up, unique_column_name
from stayscope.sources.storage import stage


@dataclass(frozen=True)
class LineLimits:
    """Boilerplate thresholds. A line is removed if it occurs in more than `max_documents` of a host's documents, or
    in more than `max_share` of them and at least `min_documents`. A document with removed lines is flagged as
    `depleted` if fewer than `min_chars` characters, or less than `min_kept_share` of its characters, remain.
    """

    max_documents: int = 100
    max_share: float = 0.01
    min_documents: int = 5
    min_chars: int = 100
    min_kept_share: float = 0.3


def _row_key(host_col: str) -> Column:
    return struct("doc_id", xxhash64(col(host_col), text_or_empty()).alias("text_hash"))


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    keyed_df = docs.select(
        _row_key(host_col).alias("row"),
        xxhash64(host_col).alias("host"),
        text_or_empty().alias("text"),
    )
    lines_df = keyed_df.select(
        "row", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    normalized_line = lower(regexp_replace("line", r"[^\p{L}\p{M}]+", ""))
    return lines_df.filter(col("line").rlike(r"\p{L}")).select(
        "row",
        "host",
        "number",
        length("line").alias("chars"),
        xxhash64("host", normalized_line).alias("line_hash"),
    )


def _find_frequent_lines(lines_df: DataFrame, limits: LineLimits) -> DataFrame:
    # A distinct count adds the counted value to the shuffle key, so hot hosts and hot lines do not cause skew.
    doc_count = count_distinct("row.text_hash")
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("on_host"))
    line_counts_df = lines_df.groupBy("host", "line_hash").agg(
        doc_count.alias("with_line")
    )
    doc_freq = col("with_line")
    candidates_df = stage(
        line_counts_df.filter(
            doc_freq >= min(limits.min_documents, limits.max_documents)
        ),
        "shared-lines",
    )
    exceeds_share = (doc_freq > limits.max_share * col("on_host")) & (
        doc_freq >= limits.min_documents
    )
    return (
        look_up(candidates_df, host_counts_df, "host")
        .filter(exceeds_share | (doc_freq > limits.max_documents))
        .select("line_hash")
    )


def remove_frequent_lines(
    docs: DataFrame, limits: LineLimits = LineLimits(), host_col: str = "source"
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `removed_chars` and `depleted` to every row.

    A null or empty text gets an empty `clean_text`, has no removed lines and is not `depleted`. Lines are counted
    by hash. The full texts are shuffled once, and only if the caller selects a text column.
    """
    lines_df = stage(_hash_lines(docs, host_col), "lines")
    key_col, removed_col, length_col = (
        unique_column_name(docs, name) for name in ("key", "removed", "length")
    )
    removals_df = (
        look_up(
            lines_df, _find_frequent_lines(lines_df, limits), "line_hash", "left_semi"
        )
        .groupBy(col("row").alias(key_col))
        .agg(collect_set(struct("number", "chars")).alias(removed_col))
    )
    removed_lines = coalesce(col(removed_col), array())

    def drop_boilerplate(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), removed_lines.number),
            lambda i: lines[i],
        )

    remaining_chars = col(length_col) - col("removed_chars")
    is_too_short = (remaining_chars < limits.min_chars) | (
        remaining_chars < limits.min_kept_share * col(length_col)
    )
    return (
        docs.withColumns(
            {key_col: _row_key(host_col), length_col: length(text_or_empty())}
        )
        .join(removals_df, key_col, "left")
        .withColumns(
            {
                "clean_text": array_join(
                    let(split(text_or_empty(), "\n"), drop_boilerplate), "\n"
                ),
                "n_removed_lines": size(removed_lines).cast("long"),
                "removed_chars": aggregate(
                    removed_lines.chars,
                    lit(0).cast("long"),
                    lambda total, chars: total + chars,
                ),
            }
        )
        .withColumn("depleted", (col("n_removed_lines") > 0) & is_too_short)
        .drop(key_col, removed_col, length_col)
    )
