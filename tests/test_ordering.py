"""Test that ordered computations stay exact when a group spans multiple partitions."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from stayscope.operators.ordering import (
    with_running_totals,
    with_previous,
    with_rank,
    with_streak_id,
)
from stayscope.operators.percentiles import exact_percentiles
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows

pytestmark = pytest.mark.usefixtures("many_ranges")

SCHEMA = "team string, id bigint, value double, n bigint"


@pytest.fixture
def rows() -> list[tuple]:
    """Return skewed rows, including a hot key with many tied values, a null key and a single-row group."""
    rng = random.Random(0)
    teams = (
        ["hot"] * 600
        + [None] * 150
        + [f"small {i % 40}" for i in range(200)]
        + ["alone"]
    )
    values = (7.0, 7.0, 7.0, None, 0.0)
    return [
        (team, row_id, rng.choice((*values, rng.uniform(-50, 50))), rng.randrange(4))
        for row_id, team in enumerate(teams)
    ]


def group_by_team(rows):
    return [
        list(members)
        for _, members in groupby(
            sorted(rows, key=lambda r: (r[0] or "", r[1])), lambda r: r[0]
        )
    ]


def test_running_totals_match_cumulative_sum(spark, rows):
    result = collect_rows(
        with_running_totals(
            create_local_df(spark, rows, SCHEMA), ["team"], ["id"], ["n"]
        )
    )
    expected = {
        row[1]: (
            sum(member[3] for member in team[: index + 1]),
            sum(member[3] for member in team),
        )
        for team in group_by_team(rows)
        for index, row in enumerate(team)
    }
    assert len(result) == len(rows)
    assert {row["id"]: (row["n_upto"], row["n_total"]) for row in result} == expected


def test_hot_key_is_split_across_partitions(spark, rows):
    ranked_df = with_rank(
        create_local_df(spark, rows, SCHEMA), ["team"], ["value", "id"]
    )
    partition_sizes_df = (
        ranked_df.filter("team = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 450


def test_rank_is_global_without_group_keys(spark, rows):
    ranked_rows = collect_rows(
        with_rank(create_local_df(spark, rows, SCHEMA), [], ["n", "id"])
    )
    assert [row["id"] for row in sorted(ranked_rows, key=lambda row: row["rank"])] == [
        row[1] for row in sorted(rows, key=lambda row: (row[3], row[1]))
    ]
    assert {row["group_size"] for row in ranked_rows} == {len(rows)}


def test_previous_row_is_found_across_range_partitions(spark, rows):
    lagged_rows = collect_rows(
        with_previous(create_local_df(spark, rows, SCHEMA), ["team"], ["id"], ["n"])
    )
    expected = {
        row[1]: previous_row and {"id": previous_row[1], "n": previous_row[3]}
        for team in group_by_team(rows)
        for previous_row, row in zip([None, *team], team)
    }
    assert len(lagged_rows) == len(rows)
    assert {row["id"]: row["previous"] for row in lagged_rows} == expected


def test_percentiles_match_numpy(spark, rows):
    rows = [*rows, ("untimed", 9000, None, 1)]
    quantiles = {"p0": 0, "p37": 0.375, "p95": 0.95, "p100": 1}
    result_df = exact_percentiles(
        create_local_df(spark, rows, SCHEMA),
        ["team"],
        "value",
        quantiles,
        {"n_all": lit(True)},
    )
    results_by_team = {row["team"]: row for row in collect_rows(result_df)}
    for team in group_by_team(rows):
        row, values = results_by_team[team[0][0]], [
            member[2] for member in team if member[2] is not None
        ]
        assert (row["n_all"], row["n_values"]) == (len(team), len(values))
        expected = (
            np.quantile(values, list(quantiles.values())).tolist()
            if values
            else [None] * 4
        )
        assert [row[name] for name in quantiles] == pytest.approx(expected)


def test_percentile_at_integer_position_returns_exact_value(spark):
    # In double precision, 0.29 * 100 is 28.999999999999996.
    rows = [("a", row_id, 0.0 if row_id < 29 else 2000.0, 1) for row_id in range(101)]
    assert (
        exact_percentiles(
            create_local_df(spark, rows, SCHEMA), ["team"], "value", {"p": 0.29}
        )
        .first()
        .p
        == 2000
    )


def test_running_totals_are_empty_for_empty_input(spark):
    assert with_running_totals(
        create_local_df(spark, [], SCHEMA), ["team"], ["id"], ["n"]
    ).isEmpty()


def test_streaks_end_at_a_gap(spark):
    periods_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("a", 4), ("b", 3)], "team string, hour bigint"
    )
    streaks_df = (
        with_streak_id(periods_df, ["team"], col("hour"))
        .groupBy("team", "streak")
        .count()
    )
    assert sorted((row.team, row["count"]) for row in streaks_df.collect()) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]
