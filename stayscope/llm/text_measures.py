"""Quality metrics that depend only on the text. They are computed per row, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from stayscope.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    ngram_at,
    text_or_empty,
    split_words,
)
from stayscope.llm.frames import unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only those that
    share a hash are compared as text, so the count is exact and takes O(n log n) time however repetitive the text is.
    """

    def pack_ngram(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return shiftleft(ngram_hash.cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            ngram_at(words, start, WINDOW_WORDS).alias("text"), start.alias("start")
        )

    packed_ngrams = transform(index_range(size(words) - (WINDOW_WORDS - 1)), pack_ngram)
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    positions = transform(
        duplicates,
        lambda ngram: sequence(ngram.start, ngram.start + (WINDOW_WORDS - 1)),
    )
    return size(array_distinct(flatten(positions)))


def add_text_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the following metric columns, all zero for null or empty text:

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: the number of characters from the set `#*$%&|<>`.
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by repeated trigrams, including their first occurrence.

    `base_failed` is true if there are fewer than `min_words` words or over `max_repeat_percent` of them are repeated.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": let(col(words_col), _count_repeated_words),
    }
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        docs.withColumn(words_col, split_words(text))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .drop(words_col)
    )
