"""Streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayscope.queries import (
    ingest_sql,
    monitoring_sql,
    requests_sql,
    scoring_sql,
    service_levels,
    traffic_sql,
)
from stayscope.queries.common_sql import LATE, USABLE, is_sampled
from stayscope.sources import tables
from stayscope.sources.models import load_model
from stayscope.streaming import exports, flips, learning, requests, responses, traffic
from stayscope.streaming.runner import Pace
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    march_timestamp,
    collect_rows,
    fetch_sql_rows,
    write_rows,
)
from tests.odd_tables import (
    DEFAULT_FEATURES,
    make_instance_json,
    make_edge_case_tables,
    request,
)

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)
ZERO_RETENTION = Pace(files_per_batch=1, remember_hours=0)


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream a table as four files, simulating a crash after the first and third. The runner returns the output path."""

    def run(
        table: tables.Table,
        job,
        *inputs: str,
        sort_key=None,
        pace=ONE_FILE_AT_A_TIME,
        **options,
    ) -> str:
        rows = make_edge_case_tables()[table]
        random.Random(8).shuffle(rows)
        if sort_key:
            rows.sort(key=sort_key)
        chunk_size = len(rows) // 4 + 1
        source_dir = tmp_path / "source"
        output_dir = str(tmp_path / "output")
        for part in range(4):
            write_rows(
                source_dir / f"part-{part}.parquet",
                table.schema,
                rows[part * chunk_size : (part + 1) * chunk_size],
            )
            if part != 1:
                job(
                    spark, str(source_dir), *inputs, output_dir, pace=pace, **options
                ).awaitTermination()
            if part in (0, 2):
                delete_last_commit(output_dir)
        return output_dir

    return run


@pytest.fixture
def model(odd_data) -> str:
    return tables.CHURN_MODELS.path_in(odd_data)


def test_each_request_gets_exactly_one_response(spark, odd_data, model, deliver):
    output_dir = deliver(tables.PREDICT_REQUESTS, requests.score_stream, model)
    responses_df = (
        requests.response_log(spark, output_dir).read().drop("day", "response")
    )
    assert_matches_sql(responses_df, odd_data, requests_sql.PREDICTION_RESPONSES)


def test_each_sampled_request_is_logged_once(spark, odd_data, model, deliver):
    output_dir = deliver(tables.PREDICT_REQUESTS, requests.log_requests, model)
    assert_matches_sql(
        requests.instance_log(spark, output_dir).read(),
        odd_data,
        requests_sql.LOGGED_INSTANCES,
    )
    assert list(Path(output_dir, "instances").glob("day=2025-03-*"))


@pytest.mark.parametrize(
    "pace", [ONE_FILE_AT_A_TIME, ZERO_RETENTION], ids=["from the state", "from disk"]
)
def test_traffic_is_deduplicated_and_ingested_unchanged(spark, odd_data, deliver, pace):
    output_dir = deliver(tables.TRAFFIC_LOG, traffic.land_traffic, pace=pace)
    assert_matches_sql(
        traffic.delivery_stats_table(spark, output_dir).read(),
        odd_data,
        traffic_sql.DELIVERY_STATS,
    )
    ingested_df = traffic.ingested_log(spark, output_dir).read().drop("day")
    assert_matches_sql(ingested_df, odd_data, "SELECT DISTINCT * FROM traffic_log")


def test_monitoring_counts_on_time_rows_once_and_logs_late_arrivals(
    spark, odd_data, model, deliver
):
    baseline_path = tables.CUSTOMER_FEATURES.path_in(odd_data)
    output_dir = deliver(
        tables.TRAFFIC_LOG, traffic.monitor_stream, baseline_path, model
    )
    summaries_df = (
        traffic.daily_summaries_table(spark, output_dir).read().drop("deviation_sum")
    )
    assert_matches_sql(summaries_df, odd_data, monitoring_sql.SAMPLE_SUMMARIES)
    late_sql = (
        f"SELECT DISTINCT * FROM traffic_log WHERE {is_sampled('log_id')} AND {LATE}"
    )
    assert_matches_sql(
        traffic.late_arrivals_log(spark, output_dir).read().drop("day"),
        odd_data,
        late_sql,
    )


def test_older_row_never_overwrites_newer_score(spark, odd_data, model, deliver):
    output_dir = deliver(tables.TRAFFIC_LOG, traffic.track_latest_scores, model)
    assert_matches_sql(
        traffic.latest_scores_table(spark, output_dir).read(),
        odd_data,
        scoring_sql.LATEST_SCORES,
    )


ARRIVAL_ORDERS = {
    "shuffled": None,
    "in order": lambda row: row["ts"],
    "newest first": lambda row: -row["ts"].timestamp(),
    "middle days last": lambda row: (row["ts"].day in (6, 7), row["ts"]),
}


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("arrival", ARRIVAL_ORDERS)
def test_flips_are_corrected_when_rows_arrive_out_of_order(
    spark, odd_data, model, deliver, arrival
):
    output_dir = deliver(
        tables.TRAFFIC_LOG, flips.signal_flips, model, sort_key=ARRIVAL_ORDERS[arrival]
    )
    assert_matches_sql(
        flips.read_current_flips(spark, output_dir), odd_data, scoring_sql.CLASS_FLIPS
    )
    if arrival == "shuffled":
        assert (
            not flips.flip_signals_table(spark, output_dir)
            .read()
            .filter("retracted")
            .isEmpty()
        )


def test_late_responses_update_their_windows(spark, odd_data, deliver):
    output_dir = deliver(tables.LOAD_RESPONSES, responses.watch_service_levels)
    expected_df = service_levels.slo_window_stream(spark, odd_data)
    assert_same_rows(
        collect_rows(responses.window_results_table(spark, output_dir).read()),
        collect_rows(expected_df),
    )


def test_export_lines_are_ingested_once_and_rejected_files_recorded(
    spark, odd_data, deliver
):
    files_path = tables.EXPORT_FILES.path_in(odd_data)
    output_dir = deliver(tables.EXPORT_LINES, exports.ingest_exports, files_path)
    history_df = exports.feature_history(spark, output_dir).read().drop("line_no")
    assert_matches_sql(history_df, odd_data, ingest_sql.FEATURE_HISTORY)
    rejected = {
        row.file_id: row.reason
        for row in exports.rejected_files_table(spark, output_dir).read().collect()
    }
    assert rejected == {
        4: "invalid header",
        5: "invalid header",
        9: "invalid header",
        99: "unknown file",
    }


def test_online_model_trains_on_each_line_once_and_can_be_served(
    spark, odd_data, model, deliver
):
    files_path = tables.EXPORT_FILES.path_in(odd_data)
    output_dir = deliver(
        tables.EXPORT_LINES, learning.update_model_online, files_path, model, memory=500
    )
    terms = (
        learning.online_model_table(spark, output_dir)
        .read()
        .orderBy("ordinal")
        .collect()
    )
    (usable,) = fetch_sql_rows(
        odd_data,
        f"SELECT count(*) AS n FROM ({ingest_sql.LOADED_FEATURES}) WHERE {USABLE}",
    )
    assert {term.n_rows_seen for term in terms} == {usable["n"]}
    assert (
        tuple(term.start_weight for term in terms)
        == load_model(spark, model).coefficients
    )
    assert load_model(spark, f"{output_dir}/model").coefficients == tuple(
        term.weight for term in terms
    )
    assert all(term.weight != term.start_weight for term in terms)


def test_stream_does_not_start_without_model(spark, odd_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model"):
        requests.score_stream(
            spark,
            tables.PREDICT_REQUESTS.path_in(odd_data),
            f"{tmp_path}/none",
            f"{tmp_path}/out",
        )
    assert not spark.streams.active


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    rows = make_edge_case_tables()[tables.TRAFFIC_LOG]
    write_rows(
        tmp_path / "source" / "first.parquet", tables.TRAFFIC_LOG.schema, rows[:10]
    )
    query = traffic.land_traffic(
        spark,
        f"{tmp_path}/source",
        f"{tmp_path}/out",
        Pace(interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        staged_path = write_rows(
            tmp_path / "second.parquet", tables.TRAFFIC_LOG.schema, rows[5:20]
        )
        Path(staged_path).rename(tmp_path / "source" / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert traffic.ingested_log(spark, f"{tmp_path}/out").read().count() == 20


@pytest.mark.parametrize("learns", [False, True], ids=["history", "model"])
def test_lines_are_buffered_until_file_metadata_arrives(
    spark, odd_data, model, tmp_path, learns
):
    files, lines = (
        make_edge_case_tables()[table]
        for table in (tables.EXPORT_FILES, tables.EXPORT_LINES)
    )
    input_dirs = (f"{tmp_path}/lines", f"{tmp_path}/files")
    output_dir = f"{tmp_path}/out"

    def run_stream() -> None:
        job, extra_args = (
            (learning.update_model_online, [model])
            if learns
            else (exports.ingest_exports, [])
        )
        job(spark, *input_dirs, *extra_args, output_dir).awaitTermination()

    write_rows(
        tmp_path / "files" / "first.parquet", tables.EXPORT_FILES.schema, files[:1]
    )
    write_rows(tmp_path / "lines" / "all.parquet", tables.EXPORT_LINES.schema, lines)
    run_stream()
    write_rows(
        tmp_path / "files" / "rest.parquet", tables.EXPORT_FILES.schema, files[1:]
    )
    run_stream()
    delete_last_commit(output_dir)
    run_stream()
    if learns:
        (usable,) = fetch_sql_rows(
            odd_data,
            f"SELECT count(*) AS n FROM ({ingest_sql.LOADED_FEATURES}) WHERE {USABLE}",
        )
        assert (
            learning.online_model_table(spark, output_dir).read().first().n_rows_seen
            == usable["n"]
        )
    else:
        history_df = exports.feature_history(spark, output_dir).read().drop("line_no")
        assert_matches_sql(history_df, odd_data, ingest_sql.FEATURE_HISTORY)
        unknown_files_df = (
            exports.rejected_files_table(spark, output_dir)
            .read()
            .filter("reason = 'unknown file'")
        )
        assert [row.file_id for row in unknown_files_df.collect()] == [99]


def test_request_files_are_scored_line_by_line(spark, model, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {
        "a": f"{request(make_instance_json())}\r\n\n{{}}\n",
        "b": "",
        "c": request(make_instance_json()),
    }.items():
        (tmp_path / "in" / name).write_text(text)
        requests.score_file_stream(
            spark, f"{tmp_path}/in", model, f"{tmp_path}/out"
        ).awaitTermination()
        delete_last_commit(f"{tmp_path}/out")
    response_rows = (
        requests.file_response_log(spark, f"{tmp_path}/out").read().collect()
    )
    statuses = sorted(
        (row.file_name[-1], row.line_no, row.http_status) for row in response_rows
    )
    assert statuses == [("a", 1, 200), ("a", 2, 500), ("a", 3, 400), ("c", 1, 200)]


def test_flip_detection_reads_history_only_for_customers_with_late_rows(
    spark, model, tmp_path, monkeypatch
):
    history_counts = []
    original_join = flips.lookup_join

    def spy_lookup_join(history_df, *args):
        history_counts.append(history_df.count())
        return original_join(history_df, *args)

    monkeypatch.setattr(flips, "lookup_join", spy_lookup_join)
    for part, (hour, n_customers) in enumerate([(1, 600), (2, 600), (4, 600), (3, 1)]):
        base_row = {
            **DEFAULT_FEATURES,
            "ts": march_timestamp(3, hour),
            "logged_at": march_timestamp(3, hour),
            "endpoint": "north",
            "complains": hour % 2,
        }
        rows = [
            {
                **base_row,
                "log_id": 1000 * hour - customer_id,
                "customer_id": customer_id,
            }
            for customer_id in range(n_customers)
        ]
        write_rows(tmp_path / "in" / f"{part}.parquet", tables.TRAFFIC_LOG.schema, rows)
        os.utime(tmp_path / "in" / f"{part}.parquet", (1e9 + part, 1e9 + part))
    flips.signal_flips(
        spark, f"{tmp_path}/in", model, f"{tmp_path}/out", ONE_FILE_AT_A_TIME
    ).awaitTermination()
    assert (
        history_counts == [0, 0, 1]
        and flips.read_current_flips(spark, f"{tmp_path}/out").count() == 602
    )
    for path in tmp_path.glob("out/links/*/*/*.parquet"):
        customer_ids = pq.ParquetFile(path).read()["customer_id"].to_pylist()
        assert customer_ids == sorted(customer_ids)
