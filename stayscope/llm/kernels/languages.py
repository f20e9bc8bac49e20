"""Language identification: count words and character n-grams per language, and score texts against those counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stayscope.llm.kernels.arrays import ranges
from stayscope.llm.kernels.words import Words, iter_word_batches

UNDETERMINED = "und"
# Tables are keyed by n-gram length. This key is reserved for the whole-word table.
WHOLE_WORDS = 0


@dataclass(frozen=True)
class GainTable:
    """Sparse table of feature gains. Entries `offsets[i]` to `offsets[i + 1]` hold the languages in which `keys[i]`
    occurs and its gain in each, defined as its log frequency minus that of an unseen feature.
    """

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The languages a model was trained on, and its gain tables in lookup order."""

    languages: list[str]
    tables: dict[int, GainTable]


def count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts `(lang, table, key, count)` for batches of `lang` and `text`."""
    for batch in batches:
        for language in batch["lang"].unique():
            for _, words in iter_word_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                word_counts = np.bincount(words.word, minlength=len(words.keys))
                counts_by_table = {WHOLE_WORDS: (words.keys, word_counts)}
                for n in range(1, longest_ngram + 1):
                    word_idx, hashes = words.ngrams(np.arange(len(word_counts)), n)
                    ngram_idx, keys = pd.factorize(hashes)
                    counts_by_table[n] = keys, np.bincount(
                        ngram_idx, word_counts[word_idx]
                    ).astype(np.int64)
                for table, (keys, counts) in counts_by_table.items():
                    labels = {
                        "lang": pa.repeat(language, len(keys)),
                        "table": np.full(len(keys), table, np.int32),
                    }
                    yield pa.record_batch(labels | {"key": keys, "count": counts})


def _word_gains(
    words: Words, model: LanguageModel, indexes: dict[int, pd.Index]
) -> np.ndarray:
    """Return a gain matrix of shape (languages, distinct words). Each word gets the mean gain of its matching
    features in the first table that has any match."""
    n_words = len(words.keys)
    gains = np.zeros((len(model.languages), n_words))
    unmatched = np.arange(n_words)
    for n, table in model.tables.items():
        word_idx, hashes = (
            (unmatched, words.keys[unmatched])
            if n == WHOLE_WORDS
            else words.ngrams(unmatched, n)
        )
        key_idx = indexes[n].get_indexer(hashes)
        word_idx = word_idx[key_idx >= 0]
        key_idx = key_idx[key_idx >= 0]
        n_hits = np.bincount(word_idx, minlength=n_words)
        n_entries = table.offsets[key_idx + 1] - table.offsets[key_idx]
        entry = ranges(table.offsets[key_idx], n_entries)
        word_idx = np.repeat(word_idx, n_entries)
        np.add.at(
            gains.reshape(-1),
            table.languages[entry] * n_words + word_idx,
            table.gains[entry] / n_hits[word_idx],
        )
        unmatched = unmatched[n_hits[unmatched] == 0]
    return gains


def predict_languages(
    batches: Iterator[pa.Array], model: LanguageModel
) -> Iterator[pa.Array]:
    """Yield an array of `(lang, score)` predictions for each batch of non-null texts."""
    indexes = {n: pd.Index(table.keys) for n, table in model.tables.items()}
    labels = np.array([*model.languages, UNDETERMINED], object)
    for texts in batches:
        # The last column stays at zero as a baseline: a language that matches none of the text's features.
        totals = np.zeros((len(texts), len(labels)))
        n_words = np.zeros(len(texts))
        for rows, words in iter_word_batches(texts):
            n_texts = len(n_words[rows])
            n_words[rows] += np.bincount(words.text, minlength=n_texts)
            for language, gains in enumerate(_word_gains(words, model, indexes)):
                totals[rows, language] += np.bincount(
                    words.text, gains[words.word], n_texts
                )
        # Words are far from independent, so assume the evidence grows with the square root of the word count.
        logits = totals / np.sqrt(np.maximum(n_words, 1))[:, None]
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        can_predict = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        language = labels[np.where(can_predict, logits.argmax(axis=1), -1)]
        yield pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), score * can_predict], ["lang", "score"]
        )
