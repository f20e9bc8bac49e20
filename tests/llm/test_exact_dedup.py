from collections import Counter

import pytest

from stayscope.llm import queries, queries_sql
from stayscope.llm.exact_dedup import (
    _find_hot_groups,
    _stage_digests,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)

HOT_KEY_ROWS = [
    (doc_id, "Same TEXT" if doc_id % 2 else "same text") for doc_id in range(300)
] + [(299, "same text")]
ROWS = [
    *HOT_KEY_ROWS,
    (None, "same text"),
    (400, "É"),
    (401, "é"),
    (402, "a  b"),
    (403, "a b"),
    *EDGE_CASE_ROWS,
]


def test_query_matches_reference_sql(spark, generated_data):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, generated_data),
        generated_data,
        queries_sql.EXACT_DUPLICATE_GROUPS,
    )


def test_only_verified_hot_groups_are_broadcast(spark):
    (hot_group,) = collect_rows(
        _find_hot_groups(_stage_digests(create_documents_df(spark, ROWS)), 0.1)
    )
    assert (hot_group["size"], hot_group["winner"]["doc_id"]) == (302, 299)


@pytest.mark.parametrize("heavy_share", [0.001, 0.1, 1.0])
def test_deduplication_is_independent_of_hot_key_threshold(spark, heavy_share):
    marked_rows = collect_rows(
        mark_exact_duplicates(create_documents_df(spark, ROWS), heavy_share)
    )
    assert len(marked_rows) == len(ROWS)
    retained_counts = Counter(
        (row["doc_id"], row["group_size"]) for row in marked_rows if row["kept"]
    )
    singletons = [
        (doc_id, 1) for doc_id in (400, 401, 402, 403, 903, None, 905, 905, 906)
    ]
    assert retained_counts == Counter([(299, 302), (902, 2), (904, 2), *singletons])
    assert {row["keep_id"] for row in marked_rows if row["group_size"] == 302} == {299}

    deduped_rows = collect_rows(
        drop_exact_duplicates(create_documents_df(spark, ROWS), heavy_share)
    )
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        doc_id for doc_id, _ in retained_counts.elements()
    )
    assert_extra_columns_preserved(deduped_rows)


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        mark_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).columns == empty_df.columns
    )
