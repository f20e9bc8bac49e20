"""Text column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def valid_text() -> Column:
    """Return text that Python can decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is equivalent to `translate` there but faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return `0, ..., count - 1`, or an empty array if `count` is below 1 (where `sequence` would count down)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ngram_at(words: Column, start: Column, n: int) -> Column:
    """Return up to `n` words from index `start`, joined by spaces."""
    return concat_ws(" ", *(get(words, start + offset) for offset in range(n)))


def fold_id(n_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id string, modulo `n_folds`. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
