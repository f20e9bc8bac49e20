"""Language identification by word-first backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean score of its longest known character n-grams. The language with the highest total score
is predicted. A word is a lowercased run of letters, so scripts without spaces rely on n-gram backoff.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stayscope.llm.expressions import valid_text
from stayscope.llm.frames import (
    limit_arrow_batch_size,
    look_up,
    where_once,
    with_fields,
)
from stayscope.llm.kernels.languages import (
    WHOLE_WORDS,
    GainTable,
    LanguageModel,
    count_features,
    predict_languages,
)
from stayscope.sources.storage import materialize

MAX_TRAINING_BYTES = 32 << 20

# Relative frequency assigned to unseen features, capped at a tenth of the lowest observed frequency.
_UNSEEN_FREQUENCY = 2e-7


def _build_model(counts: pa.Table) -> LanguageModel:
    totals = counts.group_by(["lang", "table"]).aggregate([("count", "sum")])
    entries = counts.join(totals, ["lang", "table"]).sort_by(
        [("key", "ascending"), ("lang", "ascending")]
    )
    languages, language_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    table_ids = entries["table"].to_numpy()
    keys = entries["key"].to_numpy()
    frequency = entries["count"].to_numpy() / entries["count_sum"].to_numpy()
    gain = np.log(
        frequency / min(_UNSEEN_FREQUENCY, frequency.min(initial=1) / 10)
    ).astype(np.float32)
    tables = {}
    for n in sorted(set(table_ids.tolist()), key=lambda n: (n != WHOLE_WORDS, -n)):
        mask = table_ids == n
        unique_keys, starts = np.unique(keys[mask], return_index=True)
        tables[n] = GainTable(
            unique_keys, np.append(starts, mask.sum()), language_idx[mask], gain[mask]
        )
    return LanguageModel(languages.tolist(), tables)


def _sample_training_rows(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole rows in hash order, splitting the byte budget equally between languages."""
    # 16 hash buckets per power of two gives at most about 1,000 buckets per language, regardless of row count.
    bucket = floor(
        16 * log2(shiftrightunsigned(xxhash64("doc_id", "text"), 2) + 1)
    ).alias("step")
    labelled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", bucket
    )
    sizes_df = materialize(
        labelled_df.groupBy("lang", "step").agg(
            F.sum(octet_length("text")).alias("bytes")
        )
    )
    bytes_per_lang = max_bytes / max(sizes_df.select("lang").distinct().count(), 1)
    eligible_bucket = when(
        F.sum("bytes").over(Window.partitionBy("lang").orderBy("step"))
        <= bytes_per_lang,
        col("step"),
    )
    cutoffs_df = (
        sizes_df.withColumn("fitting", eligible_bucket)
        .groupBy("lang")
        .agg(expr("coalesce(max(fitting), min(step)) last"))
    )
    return (
        look_up(labelled_df, cutoffs_df, "lang")
        .filter("step <= last")
        .select("lang", valid_text().alias("text"))
    )


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of rows with non-null `lang` and `text`. No features are pruned.

    Training uses a hash-based sample of whole rows with up to `max_training_bytes` of text, which bounds the data
    collected to the driver and sent to tasks. Each language gets an equal byte budget, but always at least one row.
    """
    partial_counts_df = limit_arrow_batch_size(
        _sample_training_rows(docs, max_training_bytes)
    ).mapInArrow(
        partial(count_features, longest_ngram=longest_ngram),
        "lang string, table int, key long, count long",
    )
    return _build_model(
        partial_counts_df.groupBy("lang", "table", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from predict_languages(batches, model)

    return predict_udf(valid_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `lang_score` (0 to 1), using the full text and no other columns.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. A text with no known features scores at most 0.5.
    """
    return with_fields(
        limit_arrow_batch_size(docs),
        _predict_language(model),
        lang_pred="lang",
        lang_score="score",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all model languages) with a score above `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_langs = list(model.languages if languages is None else languages)
    prediction = _predict_language(model)
    return where_once(
        limit_arrow_batch_size(docs),
        prediction,
        lambda pred: (pred.score > min_score) & pred.lang.isin(allowed_langs),
    )
