"""Train a paragraph classifier for licence families. The training set is small, so no Spark job is needed."""

import logging
import random
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stayscope.llm.license_texts import (
    NEGATION_PREFIXES,
    FAMILIES,
    HARD_NEGATIVES,
    LicenseFamily,
)

log = logging.getLogger(__name__)

UNKNOWN = "unknown"
# Licences are matched on English words. Version numbers do not change the family.
NON_WORD_PATTERN = "[^a-z]+"
# Features made up only of stop words are uninformative and would occur in most paragraphs.
_STOP_WORDS = frozenset(
    "a an and any are as at be by for from in is it of on or that the this to with".split()
)
_L2 = 2e-5
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """One-vs-rest logistic regression over `classes`, with `unknown` first. Each logit is `bias` plus the `weights` of
    the paragraph's unigrams and bigrams. Classes are scored independently because a paragraph can declare several
    licences. The weights are already divided by the calibrated `temperature`."""

    classes: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    temperature: float
    families: Mapping[str, LicenseFamily]
    converged: bool


def words_in(text: str) -> list[str]:
    return re.sub(NON_WORD_PATTERN, " ", text.lower()).split()


def word_pairs(words: Sequence[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)}


def _features(words: Sequence[str]) -> set[str]:
    return {
        ngram
        for ngram in {*words, *word_pairs(words)}
        if not _STOP_WORDS.issuperset(ngram.split())
    }


def _tokenize_templates(families: Mapping[str, LicenseFamily]) -> list[list[list[str]]]:
    """Tokenize each class's templates and tags. The `unknown` class uses hard negatives and negated notices."""
    notices = [
        text
        for family in families.values()
        for text in family.templates
        if words_in(text)[1] == "under"
    ]
    negated = [
        f"{NEGATION_PREFIXES[i % len(NEGATION_PREFIXES)]} {notice}"
        for i, notice in enumerate(notices)
    ]
    by_class = [
        [*HARD_NEGATIVES * 4, *negated],
        *((*family.templates, *family.tags) for family in families.values()),
    ]
    return [[words_in(text) for text in texts] for texts in by_class]


def _generate_examples(
    templates: list[list[list[str]]],
    background: list[list[str]],
    per_class: int,
    rng: random.Random,
) -> list[tuple[list[str], list[int]]]:
    """Generate labelled examples, randomly augmenting templates with surrounding text or a second licence template."""
    contexts = [
        *background,
        *(words_in(text) for text in HARD_NEGATIVES if "License" not in text),
    ]
    examples = [(words, [0]) for words in background]
    for label, texts in enumerate(templates):
        for i in range(per_class * (6 if label == 0 else 1) if texts else 0):
            words, labels, other_label = (
                texts[i % len(texts)],
                [label],
                rng.randrange(1, len(templates)),
            )
            if label and templates[other_label] and rng.random() < 0.3:
                words, labels = [*words, *rng.choice(templates[other_label])], [
                    label,
                    other_label,
                ]
            if rng.random() < 0.5:
                words = [*rng.choice(contexts)[-8:], *words, *rng.choice(contexts)[:8]]
            examples.append((words, labels))
    return examples


def _build_training_matrices(
    examples: list, vocabulary: Mapping[str, int], n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    inputs, targets = (
        np.zeros((len(examples), width), np.float32)
        for width in (len(vocabulary) + 1, n_classes)
    )
    for row, (words, labels) in enumerate(examples):
        inputs[
            row,
            [
                0,
                *(
                    vocabulary[ngram]
                    for ngram in _features(words)
                    if ngram in vocabulary
                ),
            ],
        ] = 1
        targets[row, labels] = 1
    return inputs, targets


def _fit(
    inputs: np.ndarray, targets: np.ndarray, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Fit an L2-regularized logistic regression per class. Return the weights and whether the fit converged."""
    weights = lookahead = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    # Preconditioning with an upper bound on the Hessian avoids the need for a line search.
    hessian_bound = inputs.T @ inputs / (4 * len(inputs)) + _L2 * np.eye(len(weights))
    preconditioner = np.linalg.inv(hessian_bound).astype(np.float32)
    for step in range(max_steps):
        gradient = (
            inputs.T
            @ (0.5 + 0.5 * np.tanh(inputs @ lookahead / 2) - targets)
            / len(inputs)
            + _L2 * lookahead
        )
        if np.abs(gradient).max() < _TOLERANCE:
            return lookahead, True
        weights, prev_weights = lookahead - preconditioner @ gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    log.warning("The licence classifier has not converged in %d steps", max_steps)
    return weights, False


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the scaling temperature that minimizes log loss on held-out examples (Guo et al., 2017)."""
    neg_margins = (1 - 2 * targets) * logits
    return float(
        min(
            np.geomspace(0.25, 4, 41),
            key=lambda temperature: np.logaddexp(0, neg_margins / temperature).sum(),
        )
    )


def _resembles_a_license(words: list[str], template_bigrams: list[set[str]]) -> bool:
    bigrams = word_pairs(words)
    return any(
        2 * len(bigrams & template) >= len(template) for template in template_bigrams
    )


def train_license_model(
    paragraphs: Sequence[str] = (),
    families: Mapping[str, LicenseFamily] = FAMILIES,
    per_class: int = 150,
    max_steps: int = 2_000,
    seed: int = 42,
) -> LicenseModel:
    """Train on augmented templates, labelling hard negatives, negated notices and background `paragraphs` as `unknown`.

    Paragraphs that resemble a template are excluded because their label is ambiguous. Features are limited to template
    unigrams and bigrams. Probabilities are calibrated on augmented templates from one of five folds, which is held out
    of a preliminary fit.
    """
    template_bigrams = [
        word_pairs(words_in(text))
        for family in families.values()
        for text in family.templates
    ]
    background = [
        words
        for words in map(words_in, paragraphs)
        if not _resembles_a_license(words, template_bigrams)
    ]
    templates = _tokenize_templates(families)
    rng = random.Random(seed)
    ngrams = sorted(
        {ngram for texts in templates for words in texts for ngram in _features(words)}
    )
    vocabulary = {ngram: i for i, ngram in enumerate(ngrams, 1)}

    def build_dataset(*folds: int) -> tuple[np.ndarray, np.ndarray]:
        *by_class, negatives = (
            [
                words
                for words in texts
                if zlib.crc32(" ".join(words).encode()) % 5 in folds
            ]
            for texts in (*templates, background)
        )
        return _build_training_matrices(
            _generate_examples(by_class, negatives, per_class * len(folds) // 5, rng),
            vocabulary,
            len(templates),
        )

    holdout_inputs, holdout_targets = build_dataset(0)
    temperature = _fit_temperature(
        holdout_inputs @ _fit(*build_dataset(1, 2, 3, 4), max_steps)[0], holdout_targets
    )
    weights, converged = _fit(*build_dataset(*range(5)), max_steps)
    bias, *coefficients = (weights.astype(float) / temperature).round(3).tolist()
    weights_by_ngram = dict(zip(ngrams, coefficients, strict=True))
    return LicenseModel(
        [UNKNOWN, *families], weights_by_ngram, bias, temperature, families, converged
    )
