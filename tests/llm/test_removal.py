import pytest
from pyspark.sql.functions import struct

from stayscope.llm.removal import BLOOM_FILTER_WORDS, filter_retained_rows
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, create_documents_df

# Covers an ID with two texts, a row that appears three times, and null IDs in both retained and dropped rows.
FLAGGED_ROWS = [(doc_id, f"text {doc_id}", doc_id % 3 > 0) for doc_id in range(600)]
FLAGGED_ROWS += [
    (1, "other", False),
    (2, "text 2", False),
    (2, "text 2", False),
    (None, "a", True),
    (None, None, False),
]


def get_retained_docs(docs_df, flagged_rows, filter_words=BLOOM_FILTER_WORDS):
    key = struct("doc_id", "text")
    flags_df = create_local_df(
        docs_df.sparkSession, flagged_rows, "doc_id long, text string, kept boolean"
    )
    return filter_retained_rows(
        docs_df, key, flags_df.select("doc_id", key.alias("key"), "kept"), filter_words
    )


@pytest.mark.parametrize("filter_words", [1, 16, BLOOM_FILTER_WORDS])
def test_result_is_exact_regardless_of_bloom_filter_saturation(spark, filter_words):
    docs_df = create_documents_df(spark, [row[:2] for row in FLAGGED_ROWS])
    result_df = get_retained_docs(docs_df, FLAGGED_ROWS, filter_words)
    rows = collect_rows(result_df)
    assert sorted(row["text"] for row in rows) == sorted(
        text for _, text, is_retained in FLAGGED_ROWS if is_retained
    )
    assert result_df.columns == docs_df.columns
    assert_extra_columns_preserved(rows)


def test_rows_resolved_by_first_bloom_filter_are_not_shuffled(spark):
    docs_df = spark.range(600).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    result_df = get_retained_docs(docs_df, FLAGGED_ROWS[:600])
    assert len(result_df.collect()) == 400
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
