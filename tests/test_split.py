from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from stayscope.operators import split
from stayscope.operators.split import stratified_split, training_quotas
from stayscope.queries import training
from tests.helpers import fetch_sql_rows


def labelled(spark, n_stayed: int, n_churned: int):
    return spark.range(n_stayed + n_churned).selectExpr(
        "id", f"int(id >= {n_stayed}) AS churn"
    )


def training_ids(df, **options) -> set[int]:
    return {
        row.id
        for row in stratified_split(df, "churn", ["id"], **options)
        .filter("split = 'train'")
        .collect()
    }


@given(st.integers(3, 10**13), st.integers(3, 10**13))
def test_training_quotas_total_80_percent_and_preserve_class_ratio(n_stayed, n_churned):
    quotas = training_quotas({0: n_stayed, 1: n_churned})
    total = n_stayed + n_churned
    assert sum(quotas.values()) == total * 4 // 5
    assert abs(2 * (quotas[1] * total - total * 4 // 5 * n_churned)) <= total


def test_sizes_are_exact_for_each_class(spark, data_dir):
    classes = fetch_sql_rows(
        data_dir,
        "SELECT churn, count(*) AS n FROM customer_features WHERE churn IN (0, 1) GROUP BY 1",
    )
    class_counts = {row["churn"]: row["n"] for row in classes}
    rows = training.stratified_split(spark, data_dir).collect()
    assert Counter(row.churn for row in rows) == class_counts
    assert Counter(
        row.churn for row in rows if row.split == "train"
    ) == training_quotas(class_counts)


def test_sizes_are_exact_when_cutoff_search_needs_multiple_passes(spark):
    counts_df = (
        stratified_split(labelled(spark, 1_700_003, 300_001), "churn", ["id"])
        .groupBy("churn", "split")
        .count()
    )
    assert {
        row.churn: row["count"] for row in counts_df.filter("split = 'train'").collect()
    } == {0: 1_360_002, 1: 240_001}


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = labelled(spark, 900, 100)
    train_ids = training_ids(df)
    assert train_ids == training_ids(df.orderBy(desc("id")).repartition(7))
    assert train_ids != training_ids(df, seed=43)
    bucket_counts = Counter(row_id // 100 for row_id in train_ids)
    assert all(70 <= bucket_counts[bucket] <= 90 for bucket in range(9))


@pytest.mark.parametrize(
    ("n_stayed", "n_churned", "fault"),
    [(0, 0, "class"), (1, 1, "class"), (50, 1, "class"), (3, 2, "side")],
)
def test_raises_on_too_few_rows(spark, n_stayed, n_churned, fault):
    with pytest.raises(ValueError, match=f"Each {fault}"):
        stratified_split(labelled(spark, n_stayed, n_churned), "churn", ["id"])


def test_raises_on_duplicate_key_at_cutoff(spark):
    with pytest.raises(ValueError, match="not unique"):
        stratified_split(
            labelled(spark, 50, 50).withColumn("id", lit(1)), "churn", ["id"]
        )


def test_duplicate_rows_without_key_are_split_exactly(spark, monkeypatch):
    monkeypatch.setattr(split, "_COPIES_PER_PIECE", 64)
    value_exprs = ("if(id % 2 = 0, null, id % 7) AS a", "if(id % 2 = 0, 1, null) AS b")
    df = labelled(spark, 800, 200).selectExpr("churn", *value_exprs)
    result = stratified_split(df, "churn", None).collect()
    assert Counter(row[:3] for row in result) == Counter(map(tuple, df.collect()))
    assert Counter(row.churn for row in result if row.split == "train") == {
        0: 640,
        1: 160,
    }
    assert Counter(result) == Counter(
        stratified_split(df.repartition(5), "churn", None).collect()
    )
