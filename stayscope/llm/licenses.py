"""Paragraph-level detection of the licences declared in documents.

A logistic regression on unigrams and bigrams labels each paragraph with licence families or `unknown`. A prediction
is confirmed only if the paragraph also contains most bigrams of one of that family's templates. The model is
embedded in the query plan as literals, so a scan uses only row-level built-in expressions, with no join or shuffle.
"""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    col,
    crc32,
    exp,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from stayscope.functions.once import with_column_once
from stayscope.llm.expressions import index_range, let, ngram_at, text_or_empty
from stayscope.llm.frames import unique_column_name
from stayscope.llm.license_model import (
    NON_WORD_PATTERN,
    LicenseModel,
    train_license_model,
    word_pairs,
    words_in,
)
from stayscope.llm.license_texts import RIGHTS_RESERVED_NOTICE, TERMS
from stayscope.llm.sampling import sample_by_key_hash

# A blank line, or a line break after the end of a sentence. Lines wrapped mid-sentence are not split.
PARAGRAPH_BREAK = r"\n[ \t\r]*\n|(?<=[.!?])[ \t\r]*\n"
_N_BUCKETS = 4096


def fit_license_model(docs: DataFrame, max_paragraphs: int = 1000) -> LicenseModel:
    """Train the classifier, using background text from this corpus as additional `unknown` examples.

    Samples up to `max_paragraphs` texts by hash and takes the full middle paragraph of each.
    """
    sampled_df = sample_by_key_hash(
        docs.select(text_or_empty().alias("text")), "text", max_paragraphs, docs.count()
    )
    middle_paragraph = let(
        split("text", PARAGRAPH_BREAK),
        lambda parts: parts[(size(parts) / 2).cast("int")],
    )
    paragraphs_df = sampled_df.select(middle_paragraph.alias("paragraph")).distinct()
    sample = paragraphs_df.orderBy(xxhash64("paragraph")).take(max_paragraphs)
    return train_license_model([paragraph for (paragraph,) in sample])


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _predict_probabilities(words: Column, model: LicenseModel) -> Column:
    # Spark map lookups are linear scans, so hash-bucket the weights into many small maps.
    buckets = [{} for _ in range(_N_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _N_BUCKETS][ngram] = weights
    weight_table = _json_literal(buckets, "array<map<string, array<double>>>")

    def get_weights(ngram: Column) -> Column:
        return try_element_at(
            weight_table[(crc32(ngram.cast("binary")) % _N_BUCKETS).cast("int")], ngram
        )

    def add_weights(logits: Column, ngram: Column) -> Column:
        return zip_with(
            logits, get_weights(ngram), lambda logit, weight: logit + weight
        )

    # A bigram can only be a feature if both words are in the vocabulary, so skip those starting at an unknown word.
    vocabulary = sorted({word for ngram in model.weights for word in ngram.split()})
    in_vocab_indices = F.filter(
        index_range(size(words)), lambda i: words[i].isin(vocabulary)
    )
    ngrams = flatten(
        transform(in_vocab_indices, lambda i: array(words[i], ngram_at(words, i, 2)))
    )
    features = array_distinct(
        F.filter(ngrams, lambda ngram: get_weights(ngram).isNotNull())
    )
    return transform(
        aggregate(features, lit(model.bias), add_weights),
        lambda logit: 1 / (1 + exp(-logit)),
    )


def _best_match(bigrams: Column, family: Column, model: LicenseModel) -> Column:
    """Return the family's best template match. `similarity` is the fraction of template bigrams found in the paragraph,
    and `is_firm` is false for the bare rights-reserved notice. For tags, extra paragraph bigrams lower the score.
    """
    by_family = {
        name: [
            {
                "pairs": sorted(word_pairs(words_in(text))),
                "is_tag": text in spec.tags,
                "is_firm": text != RIGHTS_RESERVED_NOTICE,
            }
            for text in (*spec.templates, *spec.tags)
        ]
        for name, spec in model.families.items()
    }
    templates = _json_literal(
        by_family,
        "map<string, array<struct<pairs array<string>, is_tag boolean, is_firm boolean>>>",
    )

    def score_template(template: Column) -> Column:
        denominator = greatest(
            size(template.pairs), when(template.is_tag, size(bigrams))
        )
        similarity = size(array_intersect(bigrams, template.pairs)) / denominator
        return struct(similarity.alias("similarity"), template.is_firm.alias("is_firm"))

    return array_max(transform(templates[family], score_template))


def _classify_paragraph(
    paragraph: Column,
    paragraph_idx: Column,
    model: LicenseModel,
    min_probability: float,
) -> Column:
    """Return a finding for each family that reaches `min_probability`, or null if `unknown` is the most likely class."""

    def build_findings(words: Column, probabilities: Column) -> Column:
        def build_finding(bigrams: Column, class_idx: Column) -> Column:
            family = lit(model.classes)[class_idx]
            prediction = (
                paragraph_idx.alias("paragraph"),
                family.alias("family"),
                probabilities[class_idx].alias("probability"),
            )
            return let(
                _best_match(bigrams, family, model),
                lambda match: struct(
                    *prediction,
                    *(match[field].alias(field) for field in ("similarity", "is_firm"))
                ),
            )

        candidates = F.filter(
            lit(list(range(1, len(model.classes)))),
            lambda i: probabilities[i] >= min_probability,
        )
        bigrams = transform(
            index_range(size(words) - 1), lambda i: ngram_at(words, i, 2)
        )
        findings = let(
            bigrams,
            lambda bigrams: transform(candidates, lambda i: build_finding(bigrams, i)),
        )
        return when(probabilities[0] < array_max(probabilities), findings)

    words = array_remove(split(lower(paragraph), NON_WORD_PATTERN), "")
    return let(
        words,
        lambda words: let(
            _predict_probabilities(words, model),
            lambda probs: build_findings(words, probs),
        ),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan every paragraph of each document for licences and add these columns:

    - `license_findings`: each prediction, with `paragraph` (zero-based), `family`, `probability` and `similarity`.
    - `licenses`: the sorted families confirmed by a template match. A bare "All rights reserved" is not
      `is_firm`, and counts only if nothing else is confirmed.
    - `license_terms`: the most restrictive terms among those families, from `license_texts.TERMS`.

    Null or empty texts, and texts with no licence, get empty lists and the terms `unknown`. Classification is
    multi-label: a paragraph gets every family that reaches `min_probability`, including ties.
    """
    findings_col = unique_column_name(docs, "findings")
    paragraphs = split(text_or_empty(), PARAGRAPH_BREAK)
    findings = transform(
        paragraphs,
        lambda paragraph, i: _classify_paragraph(paragraph, i, model, min_probability),
    )
    confirmed = F.filter(
        findings_col, lambda finding: finding.similarity >= min_similarity
    )
    explicit = F.filter(confirmed, lambda finding: finding.is_firm)
    families = when(size(explicit) > 0, explicit.family).otherwise(confirmed.family)
    strictness = {
        family: TERMS.index(spec.terms) + 1 for family, spec in model.families.items()
    }
    max_strictness = array_max(
        transform(
            "licenses",
            lambda family: _json_literal(strictness, "map<string, int>")[family],
        )
    )
    return (
        with_column_once(
            docs, findings_col, flatten(F.filter(findings, lambda x: x.isNotNull()))
        )
        .withColumns(
            {
                "license_findings": col(findings_col),
                "licenses": sort_array(array_distinct(families)),
            }
        )
        .withColumn(
            "license_terms",
            lit([model.classes[0], *TERMS])[coalesce(max_strictness, lit(0))],
        )
        .drop(findings_col)
    )
