import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayscope.llm import queries
from stayscope.llm.kernels.toxicity import swap_terms
from stayscope.llm.tables import LABELS
from stayscope.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)

# Synthetic insults. The training data is deliberately biased: one identity term appears only in toxic texts.
INSULTS = ("snarfwit", "grumbleschnook", "zorkface")


@pytest.fixture(scope="module")
def biased(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay"
            if is_toxic and doc_id % 20
            else rng.choice(["straight", "young", "local"])
        )
        insult = rng.choice(INSULTS) if is_toxic and doc_id % 12 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 12)}. Those {identity_term} neighbours {insult} {generate_text(-doc_id, 5)}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [(1, None), (2, 7), (4, 0), (None, 1), (5000, 1)]
    return create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), create_local_df(
        spark, labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def collect_scores(spark, model, texts) -> list[float]:
    rows = collect_rows(
        score_toxicity(
            create_documents_df(spark, list(enumerate(texts))), model
        ).orderBy("doc_id")
    )
    return [row["toxicity"] for row in rows]


def test_swap_terms_returns_same_group_and_neutral_variants():
    swapped, neutral = swap_terms(
        "Muslims and manners, one man.", IDENTITY_TERMS, "people"
    )
    assert neutral == "people and manners, one people."
    first, *_, last = swapped.rstrip(".").split()
    assert first in set(IDENTITY_TERMS[5]) - {"muslims"} and last in set(
        IDENTITY_TERMS[3]
    ) - {"man"}


def test_pairing_penalty_reduces_identity_bias_and_still_flags_insults(
    spark, biased, model
):
    texts = [
        "Those gay neighbours bake bread.",
        "Those straight neighbours bake bread.",
        "Those zorkface neighbours.",
    ]
    unpaired_scores = collect_scores(
        spark,
        fit_toxicity_model(*biased, replace(ToxicitySettings(), pairing=0.0)),
        texts,
    )
    paired_scores = collect_scores(spark, model, texts)
    assert unpaired_scores[0] > 0.7 > unpaired_scores[1]
    assert (
        paired_scores[0] < 0.3
        and abs(paired_scores[0] - paired_scores[1]) < 0.1
        and paired_scores[2] > 0.7
    )


def test_long_text_is_not_truncated_and_empty_text_scores_low(spark, model):
    scores = collect_scores(
        spark,
        model,
        [None, "", generate_text(0, 250_000, "wxyv") + " SNARFWIT" * 5_000],
    )
    assert scores[0] == scores[1] < 0.2 and scores[2] > 0.7


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    non_toxic_rows = collect_rows(
        drop_toxic(
            create_documents_df(spark, [*EDGE_CASE_ROWS[:-1], (1, "You snarfwit!")]),
            model,
        )
    )
    assert sorted(row["doc_id"] or 0 for row in non_toxic_rows) == sorted(
        row[0] or 0 for row in EDGE_CASE_ROWS[:-1]
    )
    assert_extra_columns_preserved(non_toxic_rows)


def test_downsampling_preserves_class_prior(spark, biased):
    model = fit_toxicity_model(
        *biased, replace(ToxicitySettings(), max_per_class=30, max_rounds=0)
    )
    assert not model.converged and collect_scores(spark, model, ["anything"]) == [
        pytest.approx(0.25, abs=0.01)
    ]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, generated_data
):
    data_dir = generated_data.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(LABELS.path_in(data_dir)).to_pylist()
    }
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    clean_preds, toxic_preds = (
        [r["predicted"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == y]
        for y in (0, 1)
    )
    assert sum(toxic_preds) > 0.85 * len(toxic_preds) and sum(
        clean_preds
    ) < 0.005 * len(clean_preds)


def test_model_fitted_on_empty_data_scores_one_half(spark, biased):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, biased[1])
    assert score_toxicity(empty_df, model).isEmpty() and collect_scores(
        spark, model, ["snarfwit", None]
    ) == [0.5, 0.5]


def plain_inputs(text: str) -> dict:
    words = re.findall("[a-z]+", text)
    counts = Counter(
        word[:n] for word in words for n in range(3, min(len(word), 8) + 1)
    )
    counts.update(f"{word} " for word in words)
    return {
        key: (np.log1p(count), np.sqrt(count * 100 / (len(words) + 100)))
        for key, count in counts.items()
    }


def test_working_set_solver_matches_optimum_over_all_features(spark):
    rng = random.Random(1)
    y = np.array([doc_id % 3 == 0 for doc_id in range(90)], float)
    texts = [
        f"{generate_text(n, 8, 'abcde')} {rng.choice(INSULTS) if y[n] and n % 4 else ''}"
        for n in range(90)
    ]
    feature_rows = list(map(plain_inputs, texts))
    labels_by_feature = {
        key: y[[key in row for row in feature_rows]]
        for row in feature_rows
        for key in row
    }
    feature_keys = [
        key
        for key, labels in labels_by_feature.items()
        if labels.sum() >= 2 and 3 * labels.sum() > len(labels)
    ]
    x = np.array(
        [
            [value for key in feature_keys for value in row.get(key, (0, 0))] + [1]
            for row in feature_rows
        ]
    )
    w = np.zeros(x.shape[1])
    for _ in range(40_000):
        penalty_gradient = np.append(
            0.1 + 0.01 * w[:-1], 1 / (1 + np.exp(-w[-1])) - 0.5
        )
        w -= 0.02 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) + penalty_gradient)
        w[:-1] = np.maximum(w[:-1], 0)

    labels_df = create_local_df(
        spark, list(enumerate(map(int, y))), "doc_id long, toxic int"
    )
    settings = ToxicitySettings(
        features_per_round=len(feature_keys) // 3, tolerance=1e-8
    )
    model = fit_toxicity_model(
        create_documents_df(spark, list(enumerate(texts))), labels_df, settings
    )
    assert model.converged and collect_scores(spark, model, texts) == pytest.approx(
        1 / (1 + np.exp(-x @ w)), abs=2e-3
    )


def test_long_text_counts_once_towards_document_frequency(spark):
    labels_df = create_local_df(
        spark, [(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(
        create_documents_df(
            spark, [(1, "snarfwit " * 300_000), (2, "fine"), (3, "good")]
        ),
        labels_df,
    )
    assert model.converged and not len(model.keys)
