"""A toxicity classifier regularized to give the same score regardless of the identity group a sentence mentions.

In labelled data, some groups appear mostly in abusive text, so a plain classifier learns their names as
insults. To counter this, identity terms in labelled sentences are swapped, and training penalizes any resulting
change in the margin (Garg et al., "Counterfactual Fairness in Text Classification", 2019).

The model is a logistic regression on words and their stems. Weights are non-negative, so friendly words cannot
offset abuse. The weights are sparse, so training uses an active set: tasks aggregate the gradient for every
feature, features that would reduce the loss are added to the set, and this repeats until none remain.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
    struct,
    try_divide,
    xxhash64,
)

from stayscope.llm.expressions import valid_text
from stayscope.llm.frames import limit_arrow_batch_size, where_once, with_fields
from stayscope.llm.kernels.toxicity import (
    ToxicityModel,
    to_list_arrays,
    count_by_label,
    loss_slopes,
    score_texts,
    build_sparse_features,
    swap_differences,
    term_pattern,
)
from stayscope.llm.paired_logistic import fit_paired_logistic
from stayscope.llm.sampling import sample_by_key_hash
from stayscope.sources.storage import delete_staged, materialize, stage

log = logging.getLogger(__name__)

THRESHOLD = 0.7

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
_SENTENCE_END = r"[.!?]\s|\n"
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
# The sample size is bounded, so a fixed task count is enough. Each task returns one gradient value per weight.
_AGGREGATION_TASKS = 16


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Training uses at most `max_per_class` full documents per class and `max_sentences` sentences
    containing an identity term, both sampled by hash. A feature is a candidate if it occurs in at least two toxic
    texts and is more frequent in toxic texts than in clean ones.

    Each round adds up to `features_per_round` candidates that would reduce the loss and defers the rest. The model's
    `converged` flag reports whether the objective met the relative `tolerance` within `max_rounds` of `max_sweeps` each.

    `pairing` is the weight of the counterfactual penalty; 0 disables it. Terms are swapped within their category and
    with `neutral_term`, since otherwise an entire category could still be learned as toxic.
    """

    max_per_class: int = 20_000
    max_sentences: int = 20_000
    features_per_round: int = 500
    max_rounds: int = 100
    max_sweeps: int = 2_000
    tolerance: float = 1e-3
    l1: float = 0.1
    l2: float = 0.01
    pairing: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    neutral_term: str = "people"


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Stage a stratified sample with `text`, `label` and `weight`, the inverse sampling rate of the class."""
    valid = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    matched = materialize(valid.join(docs.select("doc_id"), "doc_id", "left_semi"))
    class_sizes = dict(map(tuple, matched.groupBy("label").count().collect()))
    clean, toxic = (
        sample_by_key_hash(
            matched.where(col("label") == label),
            "doc_id",
            max_per_class,
            class_sizes.get(label, 0),
        )
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(materialize(clean.union(toxic))), "doc_id"
    )
    # Deduplicate: repeated texts would make rare words look predictive, and repeated IDs could exceed the sample limit.
    digests = texts.groupBy("doc_id", "label").agg(
        F.max(xxhash64("text")).alias("digest")
    )
    deduped = digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(deduped), "doc_id")
        .where("xxhash64(text) = digest")
    )
    weight = lit(
        [max(1.0, class_sizes.get(label, 0) / max_per_class) for label in (0, 1)]
    )[col("label")]
    sample = sampled_docs.distinct().select(
        valid_text().alias("text"), "label", weight.alias("weight")
    )
    return stage(sample, "toxicity-sample")


def _rank_candidate_features(sample: DataFrame) -> np.ndarray:
    """Return the keys of features overrepresented in toxic texts, by descending log-likelihood ratio."""
    n_toxic, n_total = sample.agg(count_if(col("label") == 1), count("*")).first()
    counts = sample.mapInArrow(count_by_label, "key long, toxic long, clean long")
    counts = counts.groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    expected_toxic = (toxic + clean) * (n_toxic / max(n_total, 1))

    def llr_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * F.log(try_divide(observed, expected)), lit(0.0))

    llr = llr_term(toxic, expected_toxic) + llr_term(
        clean, toxic + clean - expected_toxic
    )
    candidates = counts.where((toxic >= 2) & (toxic > expected_toxic)).select(
        "key", llr.alias("strength")
    )
    return (
        candidates.toArrow()
        .sort_by([("strength", "descending"), ("key", "ascending")])["key"]
        .to_numpy()
    )


def _select_improving_features(
    sample: DataFrame, model: ToxicityModel, candidates: np.ndarray, l1: float
) -> np.ndarray:
    """Return the candidates not yet in the model that would reduce its objective, preserving their order."""
    inactive = candidates[~np.isin(candidates, model.keys)]
    sum_gradients = partial(loss_slopes, model=_add_features(model, inactive))
    sums = (
        sample.coalesce(_AGGREGATION_TASKS)
        .mapInArrow(sum_gradients, "slopes array<float>")
        .toArrow()["slopes"]
    )
    gradient = sum(
        (task_sum.values.to_numpy()[len(model.weights) :] for task_sum in sums),
        np.zeros(2 * len(inactive)),
    )
    return inactive[gradient.reshape(-1, 2).min(axis=1) < -l1]


def _add_features(model: ToxicityModel, keys: np.ndarray) -> ToxicityModel:
    return ToxicityModel(
        np.append(model.keys, keys),
        np.pad(model.weights, (0, 2 * len(keys))),
        model.intercept,
    )


def _sample_identity_sentences(
    sample: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    return materialize(
        sample.select(explode(split("text", _SENTENCE_END)).alias("sentence"))
        .where(col("sentence").rlike(term_pattern(settings.identity_terms)))
        .orderBy(xxhash64("sentence"))
        .limit(settings.max_sentences)
    )


def _refit(
    sample: DataFrame,
    sentences: DataFrame,
    model: ToxicityModel,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Refit `model` on its current features. Only those feature columns are collected to the driver."""
    keys = model.keys

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(keys)
        for batch in batches:
            features = to_list_arrays(
                len(batch), *build_sparse_features(batch["text"], index)
            )
            yield pa.record_batch(
                features | {name: batch[name] for name in ("label", "weight")}
            )

    examples = sample.mapInArrow(
        featurize, f"{_SPARSE_ROW_SCHEMA}, label int, weight double"
    ).toArrow()
    diff_fn = partial(
        swap_differences,
        keys=keys,
        groups=settings.identity_terms,
        neutral=settings.neutral_term,
    )
    params = (
        settings.l1,
        settings.l2,
        settings.pairing,
        settings.tolerance,
        settings.max_sweeps,
    )
    return fit_paired_logistic(
        examples,
        sentences.mapInArrow(diff_fn, _SPARSE_ROW_SCHEMA).toArrow(),
        model,
        *params,
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on documents with a `toxic` label of 0 or 1, joined to `labels` on `doc_id`.

    Other label values and labels with no matching document are ignored. Duplicate texts count once, as toxic if
    any of them is labelled toxic. With no labels, every text scores 0.5.
    """
    sample = _sample_per_class(
        limit_arrow_batch_size(docs), labels, settings.max_per_class
    )
    candidates = _rank_candidate_features(sample)
    empty_model = ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    sentences = _sample_identity_sentences(sample, settings)
    model = _refit(sample.withColumn("text", lit("")), sentences, empty_model, settings)
    for _ in range(settings.max_rounds):
        if not len(
            new_features := _select_improving_features(
                sample, model, candidates, settings.l1
            )
        ):
            break
        model = _refit(
            sample,
            sentences,
            _add_features(model, new_features[: settings.features_per_round]),
            settings,
        )
    else:
        model = replace(model, converged=False)
    delete_staged(sample)
    if not model.converged:
        log.warning(
            "The toxicity fit has not converged within its limits on rounds and sweeps"
        )
    is_nonzero = model.weights.reshape(-1, 2).any(axis=1)
    return replace(
        model,
        keys=model.keys[is_nonzero],
        weights=model.weights.reshape(-1, 2)[is_nonzero].ravel(),
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from score_texts(batches, model)

    return score_batches(valid_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and an `is_toxic` flag (score >= `threshold`), without a shuffle.

    Scoring uses the full text and no other column. Null or empty text gets the model's lowest score.
    """
    scores = with_fields(
        limit_arrow_batch_size(docs),
        struct(_predict_toxicity(model).alias("score")),
        toxicity="score",
    )
    return scores.withColumn("is_toxic", col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return where_once(
        limit_arrow_batch_size(docs),
        _predict_toxicity(model),
        lambda score: score < threshold,
    )
