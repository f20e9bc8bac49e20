import math
import zlib
from collections import Counter, defaultdict

import pytest

from stayscope.llm import queries
from stayscope.llm.language_id import (
    filter_by_language,
    fit_language_model,
    identify_languages,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_stored_documents,
)

LATIN = "abcdefghijklmnop"
GREEK = "αβγδεζηθ"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 200, LATIN), "la") for n in range(5)] + [
        (n, generate_text(n, 200, GREEK), "gr") for n in range(5, 9)
    ]
    # "ababab" uses Latin letters but appears only in the Greek training data.
    return fit_language_model(
        create_documents_df(
            spark, [*rows, (9, "ababab", "gr"), (10, "щщщ", None), (11, None, "xx")]
        )
    )


def predictions(spark, model, texts) -> list[tuple[str, float]]:
    rows = collect_rows(
        identify_languages(
            create_documents_df(spark, list(enumerate(texts))), model
        ).orderBy("doc_id")
    )
    return [(row["lang_pred"], row["lang_score"]) for row in rows]


def test_identifies_language_of_held_out_documents(spark, generated_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_documents(generated_data)
    }
    rows = collect_rows(queries.language_predictions(spark, generated_data))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    texts = [
        "ABABAB!",
        "ΑΒΓΔΕΖΗΘΘΘ",
        "zzzzαzzzz",
        generate_text(1, 150_000, LATIN) + generate_text(2, 200_000, GREEK),
    ]
    assert model.languages == ["gr", "la"]
    assert [language for language, _ in predictions(spark, model, texts)] == ["gr"] * 4


def test_scores_reflect_log_frequencies(spark):
    model = fit_language_model(
        create_documents_df(spark, [(1, "x x x y", "a"), (2, "x y y y", "b")])
    )
    word_pred, tied_pred = predictions(spark, model, ["x", "x y"])
    assert (
        word_pred == ("a", pytest.approx(0.75, abs=1e-4))
        and tied_pred[0] == "a"
        and math.isclose(tied_pred[1], 0.5, abs_tol=1e-4)
    )


def test_drops_texts_without_letters_or_known_ngrams(spark, model):
    assert predictions(spark, model, [None, "", "12 !?", "́"]) == [("und", 0.0)] * 4
    retained_rows = collect_rows(
        filter_by_language(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "щщщ ююю")]), model
        )
    )
    assert sorted(row["doc_id"] or 0 for row in retained_rows) == [
        0,
        904,
        904,
        905,
        905,
        906,
    ]
    assert_extra_columns_preserved(retained_rows)


def test_empty_model_predicts_undetermined_and_retains_texts_with_letters(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert predictions(spark, model, ["some text"]) == [("und", 0.0)]
    assert (
        filter_by_language(
            create_documents_df(spark, [(1, "some text"), (2, "...")]), model
        ).count()
        == 1
    )


def reference_prediction(training_rows, text) -> tuple[str, float]:
    def get_backoff_ngrams(word):
        padded = f" {word} "
        return [
            [padded],
            *(
                [padded[i : i + n] for i in range(len(padded) - n + 1)]
                for n in (4, 3, 2)
            ),
            list(word),
        ]

    counts = defaultdict(Counter)
    for _, training_text, lang in training_rows:
        for level, ngrams in (
            pair
            for word in training_text.split()
            for pair in enumerate(get_backoff_ngrams(word))
        ):
            counts[lang, level].update(ngrams)
    log_scores = dict.fromkeys(sorted({lang for lang, _ in counts}), 0.0)
    for word in text.split():
        for level, ngrams in enumerate(get_backoff_ngrams(word)):
            if known_ngrams := [
                ngram
                for ngram in ngrams
                if any(ngram in counts[lang, level] for lang in log_scores)
            ]:
                for lang in log_scores:
                    frequencies = [
                        counts[lang, level][ngram] / counts[lang, level].total()
                        for ngram in known_ngrams
                    ]
                    log_scores[lang] += sum(
                        math.log(max(freq, 2e-7) / 2e-7) for freq in frequencies
                    ) / len(known_ngrams)
                break
    odds = {
        lang: math.exp(log_score / math.sqrt(len(text.split())))
        for lang, log_score in log_scores.items()
    }
    return max(odds, key=odds.get), pytest.approx(
        max(odds.values()) / (1 + sum(odds.values())), abs=1e-5
    )


def test_backoff_scores_match_reference(spark):
    training_rows = [
        (1, generate_text(1, 300, "abcdef"), "one"),
        (2, generate_text(2, 200, "cdefgh"), "two"),
        (3, generate_text(3, 99, "ag"), "3"),
    ]
    texts = [
        generate_text(seed, 1 + seed % 4, "abcdefghxyz") for seed in range(10, 70)
    ] + [training_rows[0][1][:30]]
    model = fit_language_model(create_documents_df(spark, training_rows))
    assert predictions(spark, model, texts) == [
        reference_prediction(training_rows, text) for text in texts
    ]


def test_vocabulary_retains_word_seen_once_per_million(spark):
    rows = [(1, "αβ " * 1_000_000 + "ababab", "gr"), (2, "ab ba abab", "la")]
    assert (
        predictions(
            spark, fit_language_model(create_documents_df(spark, rows)), ["ababab"]
        )[0][0]
        == "gr"
    )


def test_sampling_retains_rare_languages_and_filter_applies_allowlist(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((n, generate_text(n, 100, LATIN), "la") for n in range(300)),
            (300, generate_text(0, 50, GREEK), "gr"),
        ],
    )
    model = fit_language_model(docs_df, max_training_bytes=20_000)
    assert 1_000 < len(model.tables[0].keys) < 2_000
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["gr"]).collect()
    ] == [300]
