"""Vectorized word tokenization with a 64-bit polynomial rolling hash for arbitrary substrings."""

import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from stayscope.llm.kernels.arrays import (
    byte_sizes,
    sizes_to_offsets,
    slice_by_budget,
    ranges,
)

_BYTES_PER_BATCH = 1 << 19
_SPACE = 32
# The base of the polynomial hash. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = re.compile(r"\s")


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase Unicode letters and marks, and replace all other code points with a space."""
    lookup = np.zeros(sys.maxunicode + 1, np.uint32)
    lookup[code_points] = _SPACE
    for code_point in np.flatnonzero(lookup[: code_points.max() + 1]).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """A tokenized batch of texts. A word is a lowercased run of letters and marks, padded with a space on each side.

    Token `i` is an occurrence of distinct word `word[i]` in text `text[i]`. Distinct word `j` has hash `keys[j]`
    and length `sizes[j]`, including the two padding spaces.
    """

    def __init__(self, texts: list[str]):
        chars = _normalize_code_points(
            np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        )
        self._sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * _powers(_HASH_BASE, len(chars)), out=self._sums[1:])
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(chars))
        boundaries = np.flatnonzero(np.diff(chars != _SPACE))
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2] + 2
        text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        self.word, self.keys = pd.factorize(self._hashes(starts, sizes))
        representative_idx = np.empty(len(self.keys), np.int64)
        representative_idx[self.word] = np.arange(len(self.word))
        self._starts = starts[representative_idx]
        self.sizes = sizes[representative_idx]

    def _hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (
            (self._sums[starts + sizes] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)

    def ngrams(self, word_idx: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every character n-gram in the given distinct words.

        The space unigram is excluded because it occurs in every word, regardless of script.
        """
        trim = int(n == 1)
        counts = np.maximum(self.sizes[word_idx] - 2 * trim - n + 1, 0)
        return np.repeat(word_idx, counts), self._hashes(
            ranges(self._starts[word_idx] + trim, counts), n
        )

    def stems(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and `n`-letter prefix hash of each distinct word with at least `n` letters."""
        word_idx = np.flatnonzero(self.sizes - 2 >= n)
        return word_idx, self._hashes(self._starts[word_idx], n + 1)


def iter_word_batches(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """Tokenize non-null texts in consecutive row slices. A long text is split into chunks at whitespace."""
    for rows in slice_by_budget(byte_sizes(texts), _BYTES_PER_BATCH):
        strings = texts[rows].to_pylist()
        if len(strings) > 1:
            yield rows, Words(strings)
            continue
        text, start = strings[0], 0
        while start < len(text):
            match = _WHITE_SPACE.search(text, start + _BYTES_PER_BATCH)
            end = match.start() if match else len(text)
            yield rows, Words([text[start:end]])
            start = end
