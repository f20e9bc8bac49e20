import math
import re
import textwrap
from pathlib import Path

import pytest

from stayscope.llm import queries
from stayscope.llm.license_model import word_pairs, words_in
from stayscope.llm.license_texts import FAMILIES, HARD_NEGATIVES
from stayscope.llm.licenses import PARAGRAPH_BREAK, fit_license_model, scan_licenses
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_stored_documents,
)

# Phrasings that do not appear in the templates, mapped to their expected licenses.
HELD_OUT_CASES = {
    "Copyright 2021 Example Ltd. This library is released under the MIT license, see LICENSE.": [
        "MIT"
    ],
    "The photo is licensed under CC BY-NC-SA 2.0 by its author.": ["CC-BY-NC"],
    "Text is distributed under CC BY-SA 3.0 unless noted.": ["CC-BY-SA"],
    "This tool is distributed under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "(c) Example Inc. ALL RIGHTS RESERVED": ["proprietary"],
    "MIT researchers released a study under the title Public Works.": [],
    "Pilots are licensed under the rules of the state.": [],
    "The rights to the best seats are all reserved for members.": [],
    "This file is not licensed under the MIT License.": [],
    "The manual is no longer distributed under the GPL.": [],
    "The client is released under the MIT License, and the server is licensed under the GNU GPL.": [
        "GPL",
        "MIT",
    ],
    "Copyright Example Inc.\nAll rights reserved.\n\nReleased under the BSD License.": [
        "BSD"
    ],
    "Released under the BSD License.\n\nUnauthorized copying of this file via any medium is strictly prohibited.": [
        "BSD",
        "proprietary",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        create_documents_df(
            spark,
            [(n, generate_text(n, 30)) for n in range(50)]
            + [(50, "All rights reserved.")],
        )
    )


def run_license_scan(spark, model, texts) -> list[dict]:
    return collect_rows(
        scan_licenses(
            create_documents_df(spark, list(enumerate(texts))), model
        ).orderBy("doc_id")
    )


def test_classifies_templates_held_out_cases_and_hard_negatives(spark, model):
    expected = {
        text: [name]
        for name, family in FAMILIES.items()
        for text in (*family.templates, *family.tags)
    }
    expected |= dict.fromkeys(HARD_NEGATIVES, []) | HELD_OUT_CASES
    assert {
        row["text"]: row["licenses"] for row in run_license_scan(spark, model, expected)
    } == expected


def test_ignores_prediction_below_template_similarity_threshold(spark, model):
    (row,) = run_license_scan(spark, model, ["Apache License, see version notes."])
    (finding,) = row["license_findings"]
    assert finding["family"] == "Apache" and finding["similarity"] < 0.75
    assert (row["licenses"], row["license_terms"]) == ([], "unknown")


def test_wrapped_lines_form_one_paragraph_and_most_restrictive_terms_apply(
    spark, model
):
    wrapped_text = textwrap.fill(FAMILIES["GPL"].templates[0], 30)
    (row,) = run_license_scan(
        spark,
        model,
        [
            f"Released under the MIT License.\n{generate_text(1, 100_000)}\n\n{wrapped_text}"
        ],
    )
    assert [finding["paragraph"] for finding in row["license_findings"]] == [0, 2]
    assert (row["licenses"], row["license_terms"]) == (["GPL", "MIT"], "copyleft")


def test_edge_case_rows_have_no_license(spark, model):
    rows = collect_rows(
        scan_licenses(
            create_documents_df(spark, EDGE_CASE_ROWS).withColumnRenamed(
                "lang", "licenses"
            ),
            model,
        )
    )
    assert [(row["licenses"], row["license_terms"]) for row in rows] == [
        ([], "unknown")
    ] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(rows)


def test_query_findings_match_declared_licenses(spark, generated_data):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU Gen",
        "MIT": "MIT Lic",
        "proprietary": "rights res",
    }
    expected = {
        row["doc_id"]: [
            family for family, keyword in keywords.items() if keyword in row["text"]
        ]
        for row in read_stored_documents(generated_data)
    }
    actual = collect_rows(queries.license_findings(spark, generated_data))
    assert {row["doc_id"]: row["licenses"] for row in actual} == expected


def test_empty_input_returns_empty_output(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).isEmpty()


def reference_findings(model, text: str) -> list[tuple]:
    findings = []
    for paragraph_index, words in enumerate(
        map(words_in, re.split(PARAGRAPH_BREAK, text))
    ):
        bigrams = word_pairs(words)
        weight_rows = [
            model.bias,
            *(
                model.weights[ngram]
                for ngram in {*words, *bigrams}
                if ngram in model.weights
            ),
        ]
        unknown_prob, *family_probs = (
            1 / (1 + math.exp(-sum(logits))) for logits in zip(*weight_rows)
        )
        for (name, family), probability in zip(model.families.items(), family_probs):
            if probability >= 0.5 and unknown_prob < max(family_probs):
                references = [
                    (word_pairs(words_in(ref_text)), ref_text in family.tags)
                    for ref_text in family.templates + family.tags
                ]
                similarity = max(
                    len(bigrams & ref_bigrams)
                    / max(len(ref_bigrams), is_tag * (len(words) - 1))
                    for ref_bigrams, is_tag in references
                )
                findings.append((paragraph_index, name, probability, similarity))
    return findings


def test_findings_match_reference(spark, model):
    assert model.converged
    for row in run_license_scan(
        spark,
        model,
        [*HELD_OUT_CASES, "\n\n".join(HELD_OUT_CASES), " ".join(HELD_OUT_CASES)],
    ):
        actual = [tuple(finding.values())[:4] for finding in row["license_findings"]]
        assert actual == [
            pytest.approx(finding) for finding in reference_findings(model, row["text"])
        ]


@pytest.mark.skipif(
    not Path("/usr/share/common-licenses").is_dir(),
    reason="This system has no licence texts",
)
def test_classifies_full_license_texts(spark, model):
    expected = {
        "Apache-2.0": "Apache",
        "BSD": "BSD",
        "CC0-1.0": "public-domain",
        "MPL-2.0": "MPL",
    }
    expected |= {"GPL-2": "GPL", "GPL-3": "GPL", "LGPL-2.1": "LGPL", "LGPL-3": "LGPL"}
    rows = run_license_scan(
        spark,
        model,
        [Path("/usr/share/common-licenses", name).read_text() for name in expected],
    )
    assert [row["licenses"] for row in rows] == [
        [family] for family in expected.values()
    ]
