"""Toxicity classifier kernels: word and stem features, counterfactual identity swaps, and scoring."""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa

from stayscope.llm.kernels.arrays import (
    byte_sizes,
    sizes_to_offsets,
    slice_by_budget,
    ranges,
)
from stayscope.llm.kernels.words import Words, iter_word_batches

# Stem features let inflected forms of a toxic word share weights.
_STEM_LETTERS = range(3, 9)
# Added to the word count when computing density, so a single word cannot dominate a short text.
_LENGTH_SMOOTHING_WORDS = 100
_BYTES_PER_SUM = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model where feature `keys[j]` has count weight `weights[2 * j]` and density weight `weights[2 * j + 1]`."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float
    converged: bool = True


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and feature hashes of every distinct word and its stems."""
    features = [
        (np.arange(len(words.keys)), words.keys),
        *(words.stems(n) for n in _STEM_LETTERS),
    ]
    return np.concatenate([word_idx for word_idx, _ in features]), np.concatenate(
        [keys for _, keys in features]
    )


def _feature_occurrences(
    words: Words, word_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a word-to-feature mapping into the text index and feature index of each occurrence."""
    features_per_word = np.bincount(word_idx, minlength=len(words.keys))
    counts = features_per_word[words.word]
    entries = ranges(sizes_to_offsets(features_per_word)[words.word], counts)
    return (
        np.repeat(words.text, counts),
        feature_idx[np.argsort(word_idx, kind="stable")][entries],
    )


def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial per-feature document frequencies `(key, toxic, clean)` from batches of `text` and `label`."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for rows, chunks in groupby(
            iter_word_batches(batch["text"]), lambda chunk: chunk[0]
        ):
            # Multiple chunks always belong to a single long text, which must count only once per feature.
            seen_keys = np.empty(0, np.int64)
            for _, words in chunks:
                word_idx, hashes = _word_features(words)
                is_new = ~np.isin(hashes, seen_keys)
                feature_idx, keys = pd.factorize(hashes[is_new])
                text_idx, feature_idx = _feature_occurrences(
                    words, word_idx[is_new], feature_idx
                )
                text_idx, feature_idx = np.divmod(
                    pd.unique(text_idx * len(keys) + feature_idx), max(len(keys), 1)
                )
                is_toxic, seen_keys = labels[rows][text_idx] == 1, np.append(
                    seen_keys, keys
                )
                toxic, clean = (
                    np.bincount(feature_idx[mask], minlength=len(keys))
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch({"key": keys, "toxic": toxic, "clean": clean})


def build_sparse_features(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row.

    The log count of a feature detects a few toxic words in a long text. Its density distinguishes those from
    an incidental occurrence in a long, clean text.
    """
    n_words = np.zeros(len(texts))
    flat_indices = [np.empty(0, np.int64)]
    width = max(len(vocabulary), 1)
    for rows, words in iter_word_batches(texts):
        n_words[rows] += np.bincount(words.text, minlength=len(n_words[rows]))
        word_idx, hashes = _word_features(words)
        feature_idx = vocabulary.get_indexer(hashes)
        text_idx, feature_idx = _feature_occurrences(
            words, word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        flat_indices.append((rows.start + text_idx) * width + feature_idx)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_idx, feature_idx = np.divmod(unique_indices, width)
    density = (
        counts * _LENGTH_SMOOTHING_WORDS / (n_words[row_idx] + _LENGTH_SMOOTHING_WORDS)
    )
    col_idx = np.stack((2 * feature_idx, 2 * feature_idx + 1), 1)
    values = np.stack((np.log1p(counts), np.sqrt(density)), 1)
    return np.repeat(row_idx, 2), col_idx.ravel(), values.ravel()


def to_list_arrays(
    n_rows: int, row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array]:
    offsets = pa.array(
        sizes_to_offsets(np.bincount(row_idx, minlength=n_rows)), pa.int32()
    )
    return {
        "columns": pa.ListArray.from_arrays(offsets, col_idx.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    }


def term_pattern(groups: Sequence[Sequence[str]]) -> str:
    """Build a regex that matches any term as a whole word and works in both Python and the JVM."""
    return rf"(?i)\b(?:{'|'.join(re.escape(term) for group in groups for term in group)})\b"


def swap_terms(
    sentence: str, groups: Sequence[Sequence[str]], neutral: str
) -> list[str]:
    """Return two counterfactuals: one swaps each term within its group, the other replaces it with `neutral`."""
    shift = zlib.crc32(sentence.encode())
    replacements = {
        term.lower(): group[(i + 1 + shift % max(len(group) - 1, 1)) % len(group)]
        for group in groups
        for i, term in enumerate(group)
    }
    pattern = re.compile(term_pattern(groups))
    return [
        pattern.sub(lambda m: replacements.get(m[0].lower(), neutral), sentence),
        pattern.sub(neutral, sentence),
    ]


def swap_differences(
    batches: Iterator[pa.RecordBatch],
    keys: np.ndarray,
    groups: Sequence[Sequence[str]],
    neutral: str,
) -> Iterator[pa.RecordBatch]:
    """Yield the feature deltas (counterfactual minus original) for each counterfactual of each `sentence`."""
    vocabulary = pd.Index(keys)
    width = max(2 * len(keys), 1)
    for batch in batches:
        sentences = batch["sentence"].to_pylist()
        pairs = [
            (swapped, sentence)
            for sentence in sentences
            for swapped in swap_terms(sentence, groups, neutral)
        ]
        row_idx, col_idx, values = build_sparse_features(
            pa.array([text for pair in pairs for text in pair], pa.string()), vocabulary
        )
        flat_indices, inverse = np.unique(
            row_idx // 2 * width + col_idx, return_inverse=True
        )
        delta = np.bincount(
            inverse, np.where(row_idx % 2, -values, values), len(flat_indices)
        )
        yield pa.record_batch(
            to_list_arrays(
                len(pairs),
                *np.divmod(flat_indices[delta != 0], width),
                delta[delta != 0],
            )
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def loss_slopes(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the loss gradient for the model weights, summed over batches of `text`, `label` and `weight`."""
    vocabulary = pd.Index(model.keys)
    gradient = np.zeros(len(model.weights))
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in slice_by_budget(byte_sizes(batch["text"]), _BYTES_PER_SUM)
        ):
            row_idx, col_idx, values = build_sparse_features(chunk["text"], vocabulary)
            margins = model.intercept + np.bincount(
                row_idx, model.weights[col_idx] * values, len(chunk)
            )
            residuals = chunk["weight"].to_numpy() * (
                sigmoid(margins) - chunk["label"].to_numpy()
            )
            gradient += np.bincount(col_idx, residuals[row_idx] * values, len(gradient))
    yield pa.record_batch(
        {
            "slopes": pa.ListArray.from_arrays(
                [0, len(gradient)], gradient.astype(np.float32)
            )
        }
    )


def score_texts(
    batches: Iterator[pa.Array], model: ToxicityModel
) -> Iterator[pa.Array]:
    vocabulary = pd.Index(model.keys)
    for texts in batches:
        row_idx, col_idx, values = build_sparse_features(texts, vocabulary)
        yield pa.array(
            sigmoid(
                model.intercept
                + np.bincount(row_idx, model.weights[col_idx] * values, len(texts))
            )
        )
