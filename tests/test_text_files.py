"""Tests for in-place, block-based text file reads and streaming scoring of request files."""

import json
import os
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from stayscope.sources import text_files
from stayscope.sources.storage import session_settings, get_checkpoint_dir
from stayscope.sources.tables import CHURN_MODELS
from stayscope.streaming import requests
from stayscope.streaming.runner import Pace
from tests.helpers import probabilities, collect_rows
from tests.odd_tables import EDGE_CASE_BODIES, WEIGHTS, make_instance_json, request
from tests.test_requests import outcome
from tests.test_streams import delete_last_commit

# Lines that a naive reader might drop.
EDGE_CASE_LINES = [
    "",
    "\t",
    " ",
    "\x00",
    "\x0b\x0c",
    "#",
    '"',
    "\u2028",
    "same",
    "same",
    "x" * 5000,
]


def bytes_read(spark) -> int:
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def bytes_stored(spark) -> int:
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return sum(
        path.stat().st_size for path in checkpoint_dir.rglob("part-*") if path.is_file()
    )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_readers_preserve_every_line(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(text_files, "MAX_BROADCAST_BLOCKS", broadcast_limit)
    files = {
        "a": EDGE_CASE_LINES * 3,
        "b": ["only"],
        "c": [],
        "d": ["first", "first", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    numbered_df = text_files.read_numbered_lines(spark, str(tmp_path))
    # Line numbers must stay stable even if Spark would now split the files differently.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = sorted(
            (row.file_name[-1], row.line_no, row.line_text)
            for row in numbered_df.collect()
        )
    assert actual == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    data_lines_df = text_files.read_lines_after_first(spark, str(tmp_path))
    assert sorted(data_lines_df.collect()) == sorted(
        numbered_df.filter("line_no > 1").select(*data_lines_df.columns).collect()
    )
    first_lines = {
        row.file_name[-1]: row.first_line
        for row in text_files.read_first_lines(spark, str(tmp_path)).collect()
    }
    assert first_lines == {"a": "", "b": "only", "c": None, "d": "first"}


def test_large_file_is_not_copied_or_fully_scanned_for_header(spark, tmp_path):
    file_size = (tmp_path / "large").write_text(
        "".join(os.urandom(100).hex() + "\n" for _ in range(400_000))
    )
    bytes_before = bytes_read(spark)
    assert text_files.read_first_lines(spark, str(tmp_path)).count() == 1
    assert text_files.read_lines_after_first(spark, str(tmp_path)).count() == 399_999
    assert file_size <= bytes_read(spark) - bytes_before < 1.3 * file_size
    bytes_before = bytes_stored(spark)
    assert (
        text_files.read_numbered_lines(spark, str(tmp_path))
        .agg(F.max("line_no"))
        .first()[0]
        == 400_000
    )
    assert bytes_stored(spark) - bytes_before < file_size / 100


def test_streamed_request_files_get_one_response_per_line(
    spark, odd_data, tmp_path, monkeypatch
):
    bodies = [
        (body or "").replace("\r", " ").replace("\n", " ") for body in EDGE_CASE_BODIES
    ]
    nested_body = request(make_instance_json(note="[" * 1500 + "]" * 1500))
    files = {
        "large.jsonl": [*bodies, "", nested_body, *bodies],
        "sub/a b.txt": [request(make_instance_json())] * 3,
        "old": ["", "{}"],
    }
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    partition_counts = []

    def spy_number_lines(batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return text_files.number_lines(batch_df)

    monkeypatch.setattr(requests, "number_lines", spy_number_lines)
    for name, lines in files.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text("".join(f"{line}\n" for line in lines))
        if name == "old":
            os.utime(input_dir / name, (1e9, 1e9))
        with session_settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": str(
                    8_000 + 4_000 * len(partition_counts)
                )
            },
        ):
            model_path, stream_config = CHURN_MODELS.path_in(odd_data), Pace(
                files_per_batch=1
            )
            requests.score_file_stream(
                spark, str(input_dir), model_path, output_dir, stream_config
            ).awaitTermination()
        delete_last_commit(output_dir)
    assert partition_counts[0] > partition_counts[1] > 8

    def index_by_line(log_factory) -> dict:
        rows = collect_rows(log_factory(spark, output_dir).read())
        rows_by_line = {
            (unquote(row["file_name"]).partition("/in/")[2], row["line_no"]): row
            for row in rows
        }
        assert len(rows_by_line) == len(rows)
        return rows_by_line

    responses = index_by_line(requests.file_response_log)
    rejected = index_by_line(requests.refused_line_log)
    expected = {
        (name, line_no): line
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    }
    assert set(responses) == set(expected)
    for line_key, line in expected.items():
        (error_code, vectors), response = outcome(line), json.loads(
            responses[line_key]["response"]
        )
        assert responses[line_key]["error_code"] == error_code and (
            line_key in rejected
        ) == bool(error_code)
        if error_code:
            assert (rejected[line_key]["body"], rejected[line_key]["reason"]) == (
                line,
                response["error"],
            )
        else:
            actual = [
                prediction["probability_churn"]
                for prediction in response["predictions"]
            ]
            assert actual == pytest.approx(probabilities(vectors, (*WEIGHTS, 0.1)))
