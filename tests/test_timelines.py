"""Check interval sweeps, as-of joins and feature histories against brute-force reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from stayscope import CHURN
from stayscope.operators.asof import asof_join
from stayscope.operators.service_levels import with_in_flight
from stayscope.plans import history, training
from stayscope.queries.common_sql import COLUMNS, FEATURES
from stayscope.queries.ingest_sql import FEATURE_VERSIONS, MERGED_FEATURES
from stayscope.queries.training_sql import LABELLED_TRAFFIC
from stayscope.sources.storage import create_local_df, session_settings
from stayscope.sources.tables import (
    CUSTOMER_FEATURES,
    EXPORT_FILES,
    LOAD_RESPONSES,
    TRAFFIC_LOG,
)
from tests.helpers import assert_matches_sql, march_timestamp, collect_rows
from tests.odd_tables import (
    HEADER,
    DEFAULT_FEATURES,
    csv_line,
    make_edge_case_tables,
    write_edge_case_tables,
)

pytestmark = pytest.mark.usefixtures("many_ranges")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_in_flight_counts_match_brute_force(spark):
    rng = random.Random(1)
    # Duration in ms -> whole microseconds. Many requests end exactly as others start, on both sides of midnight.
    ms_to_us = {
        0.0: 0,
        0.0004: 0,
        0.0005: 1,
        0.0025: 3,
        0.01: 10,
        0.0625: 63,
        9e7: 9 * 10**10,
        1e300: 10**303,
    }
    starts = [("north", 0)] * 300 + [
        (rng.choice(("north", "North")), rng.randint(-60, 60)) for _ in range(550)
    ]
    starts += [("north", 86_400 * 10**6 * rng.randint(1, 2)) for _ in range(50)]
    spans = [
        (key, *start_event, rng.choice([*ms_to_us, None]))
        for key, start_event in enumerate(starts)
    ]
    rows = [
        (
            key,
            key % 3,
            endpoint,
            march_timestamp(4) + timedelta(microseconds=t),
            200,
            ms,
            None,
        )
        for key, endpoint, t, ms in spans
    ]
    intervals = [
        (key, endpoint, t, t + ms_to_us[ms])
        for key, endpoint, t, ms in spans
        if ms is not None
    ]
    expected = {
        key: 1
        + sum(
            other_key != key and other_endpoint == endpoint and start <= t < end
            for other_key, other_endpoint, start, end in intervals
        )
        for key, endpoint, t, _ in intervals
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        in_flight_df = with_in_flight(
            create_local_df(spark, rows, LOAD_RESPONSES.schema).repartition(3)
        )
    assert {
        row.response_id: row.in_flight for row in in_flight_df.collect()
    } == expected
    assert max_partition_fraction(in_flight_df.filter("response_id < 300")) < 0.6


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(2)
    facts = [
        (fact_id, rng.choice((7, 7, None, *range(4))), rng.randrange(100))
        for fact_id in range(3000)
    ]
    changes = {
        (key, rng.randrange(100)): rng.choice((0, 1, None))
        for key in (1, 2, 9, None)
        for _ in range(15)
    }
    changes |= {(7, 3): 1, (7, 97): None}
    joined_df = asof_join(
        create_local_df(spark, facts, "id int, key int, t int").repartition(3),
        create_local_df(
            spark,
            [(*key_and_time, value) for key_and_time, value in changes.items()],
            "key int, t int, value int",
        ),
        "key",
        "t",
        "id",
        look_ahead=["id"],
    )
    rows = collect_rows(joined_df)
    assert sorted(row["id"] for row in rows) == list(range(3000))
    for row in rows:
        key_changes = sorted(
            (t, value)
            for (key, t), value in changes.items()
            if key is not None and key == row["key"]
        )
        actual = [
            row[name] and tuple(row[name].values())
            for name in ("change_before", "change_after")
        ]
        before = [change for change in key_changes if change[0] <= row["t"]]
        after = [change for change in key_changes if change[0] > row["t"]]
        assert actual == [max(before, default=None), min(after, default=None)]
        later_facts = (
            (t, fact_id)
            for fact_id, key, t in facts
            if key == row["key"] and (t, fact_id) > (row["t"], row["id"])
        )
        assert row["id_after"] == min(later_facts, default=(None, None))[1]
    assert (
        max_partition_fraction(
            joined_df.filter("key = 7 AND change_before IS NOT NULL")
        )
        < 0.6
    )


def test_retraining_table_is_deduplicated_and_trainable(
    spark, generated_data, tmp_path
):
    report = history.label_served_traffic(
        spark, TRAFFIC_LOG.path_in(generated_data), generated_data, f"{tmp_path}/t"
    )
    expected_sql = f"""SELECT DISTINCT log_id, {FEATURES}, next_churn AS churn
        FROM traffic_log JOIN ({LABELLED_TRAFFIC}) USING (log_id) WHERE trainable"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/t"), generated_data, expected_sql
    )
    run = training.train_churn_model(spark, f"{tmp_path}/t", f"{tmp_path}/model")
    assert (run.n_read, run.n_set_aside) == (
        report.n_trainable,
        0,
    ) and report.n_read > report.n_instances


def test_late_export_restores_previously_deduplicated_version(spark, tmp_path):
    row = {**DEFAULT_FEATURES, "churn": 0}
    files = [
        (file_id, f"{file_id}.csv", march_timestamp(file_id), f"Customer ID,{HEADER}")
        for file_id in (1, 2, 3)
    ]
    lines = [
        (file_id, 2, f"5,{csv_line(row, age=age)}")
        for file_id, age in ((1, "40"), (2, "50"), (3, "40"))
    ]
    overrides = {
        "export_lines": lines,
        "customer_features": [
            {"customer_id": customer_id, **row} for customer_id in (5, 6)
        ],
    }
    full_data_dir = write_edge_case_tables(
        tmp_path / "whole", export_files=files, **overrides
    )
    for step, batch_files in enumerate([files[::2], files[1:2], files[:2]]):
        exports_dir = write_edge_case_tables(
            tmp_path / str(step), export_files=batch_files, **overrides
        )
        versions_df = history.record_feature_versions(
            spark,
            exports_dir,
            CUSTOMER_FEATURES.path_in(full_data_dir),
            f"{tmp_path}/v",
        )
    assert [
        row.age
        for row in versions_df.filter("customer_id = 5").orderBy("version_no").collect()
    ] == [30, 40, 50, 40]
    assert_matches_sql(versions_df, full_data_dir, FEATURE_VERSIONS)


def test_point_in_time_restore_matches_merge_of_exports_up_to_cutoff(
    spark, odd_data, tmp_path
):
    history.record_feature_versions(
        spark, odd_data, CUSTOMER_FEATURES.path_in(odd_data), f"{tmp_path}/v"
    )
    for as_of in (march_timestamp(1), march_timestamp(2), march_timestamp(3, 23, 59)):
        landed_files = [
            file for file in make_edge_case_tables()[EXPORT_FILES] if file[2] <= as_of
        ]
        history.restore_feature_table(spark, f"{tmp_path}/v", as_of, f"{tmp_path}/then")
        expected_sql = f"SELECT {CHURN.key}, {COLUMNS} FROM ({MERGED_FEATURES})"
        snapshot_dir = write_edge_case_tables(
            tmp_path / "tables", export_files=landed_files
        )
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/then"), snapshot_dir, expected_sql
        )
