"""Apply keep/drop decisions computed on narrow rows to the full documents, without shuffling their text.

Two Bloom filters on `doc_id` form a cascade. The first holds the ids of rows to drop, so a row that misses it is kept.
The second holds the ids of retained rows that still match the first (its false positives), so a row that matches only
the first is dropped. Only rows that match both are shuffled and resolved by an exact key join.

The filters have a fixed maximum size. As they saturate, more rows need the exact join; the result is unaffected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bit_or, broadcast, col, expr, pmod, xxhash64

from stayscope.llm.frames import keep_first_per_key, unique_column_name
from stayscope.sources.storage import stage

# Maximum 64-bit words (one per row) in a broadcast filter. The false positive rate is under 10% up to ten million ids.
BLOOM_FILTER_WORDS = 1 << 20

# Each id sets three bits in one word. A shift uses only the lowest six bits of the shift amount.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), {shift})))"
    for shift in (40, 46, 52)
)


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("doc_id"), n_words)


def _build_bloom_filter(df: DataFrame, n_words: int) -> DataFrame:
    return stage(
        df.groupBy(_bloom_word_index(n_words).alias("word")).agg(
            bit_or(expr(_BLOOM_MASK_SQL)).alias("bits")
        ),
        "id-filter",
    )


def _probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, n_words: int, how: str
) -> DataFrame:
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    might_contain = (col(word_col) == _bloom_word_index(n_words)) & expr(
        f"(({_BLOOM_MASK_SQL}) & ~{bits_col}) = 0"
    )
    return df.join(broadcast(bloom_filter.toDF(word_col, bits_col)), might_contain, how)


def filter_retained_rows(
    docs: DataFrame,
    key: Column,
    decisions: DataFrame,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the retained rows of `docs`, with all their columns.

    `decisions` must be materialized and cover every row of `docs` with `doc_id`, `key` (the value of `key`) and `kept`.
    The key must include the id. If rows sharing a key have conflicting decisions, the one with the smallest text is
    kept. Null is treated as a regular id. `docs` is scanned once, and again if any row needs the exact join.
    """
    drop_filter = _build_bloom_filter(decisions.filter("NOT kept"), n_words)
    definitely_retained = _probe_bloom_filter(docs, drop_filter, n_words, "left_anti")
    false_positives = stage(
        _probe_bloom_filter(
            decisions.filter("kept"), drop_filter, n_words, "left_semi"
        ),
        "caught-winners",
    )
    if false_positives.isEmpty():
        return definitely_retained
    candidates = _probe_bloom_filter(docs, drop_filter, n_words, "left_semi")
    key_col = unique_column_name(docs, "key")
    # Cast to the staged key's exact type so that the join reuses the deduplication shuffle.
    keyed = _probe_bloom_filter(
        candidates, _build_bloom_filter(false_positives, n_words), n_words, "left_semi"
    ).withColumn(key_col, key.cast(false_positives.schema["key"].dataType))
    exact_matches = keep_first_per_key(keyed, key_col, asc("text")).join(
        false_positives.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    return definitely_retained.union(exact_matches.drop(key_col))
