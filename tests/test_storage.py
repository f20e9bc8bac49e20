"""Test versioned tables, the shared checkpoint directory and the CLI."""

from types import SimpleNamespace

import pytest

from stayscope import cli
from stayscope.functions.sampling import in_sample
from stayscope.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    delete_staged,
    create_local_df,
    list_matching_names,
    make_unique_path,
    session_settings,
    get_checkpoint_dir,
    stage,
)
from stayscope.sources.tables import (
    CHURN_MODELS,
    LOAD_RESPONSES,
    PREDICT_REQUESTS,
    read_table,
)
from stayscope.sources.versioned import VersionedTable
from tests.odd_tables import (
    HEADER,
    csv_line,
    generate_customers,
    make_instance_json,
    request,
)

SCHEMA = "key int, value string"


def test_versioned_table_compacts_changes_and_retains_earlier_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    for version in range(5):
        table.upsert(
            create_local_df(spark, [(0, f"v{version}"), (version + 1, None)], SCHEMA),
            version,
        )
    version_types = [
        path.name.partition("-")[0]
        for path in sorted(tmp_path.iterdir(), key=lambda path: path.name[-8:])
    ]
    assert version_types == ["snapshot", "changes", "changes", "snapshot", "changes"]
    assert dict(table.read().collect()) == {0: "v4", **dict.fromkeys(range(1, 6))}
    assert dict(table.read(before=2).collect()) == {0: "v1", 1: None, 2: None}
    assert table.next_version() == 5
    with pytest.raises(ValueError, match="changes since"):
        read_table(spark, str(tmp_path))


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_local_df(spark, [(1, "kept")], SCHEMA), 0)
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(
            spark.range(2).selectExpr(
                "int(id) AS key", "string(raise_error('lost executor')) AS value"
            ),
            1,
        )
    assert dict(read_table(spark, str(tmp_path)).collect()) == {1: "kept"}
    assert table.next_version() == 1


def test_versions_are_readable_when_cluster_disables_success_markers(spark, tmp_path):
    (conf_key,) = SUCCESS_MARKER_OPTIONS
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    spark.conf.set(conf_key, "false")
    try:
        table.replace(create_local_df(spark, [(1, "kept")], SCHEMA), 0)
    finally:
        spark.conf.unset(conf_key)
    assert dict(table.read().collect()) == {1: "kept"}


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_unique_path(spark, "a").startswith(get_checkpoint_dir(spark))
    assert make_unique_path(spark, "a") != make_unique_path(spark, "a")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.mark.parametrize(("rate", "expected"), [(0, 0), (0.25, 5000), (1, 20_000)])
def test_sample_size_matches_sampling_rate(spark, rate, expected):
    assert spark.range(20_000).filter(in_sample("id", rate)).count() == pytest.approx(
        expected, rel=0.05
    )


def test_cli_end_to_end_from_csv_to_responses(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *map(csv_line, generate_customers(200))])
    )
    (tmp_path / "requests.json").write_text(
        f"{request(make_instance_json(), make_instance_json())}\n\n{request('{}')}\n"
    )
    cli.main(
        ["load-feature-table", f"{tmp_path}/export.csv", f"{tmp_path}/table"], spark
    )
    cli.main(
        [
            "train-churn-model",
            f"{tmp_path}/table",
            f"{tmp_path}/model",
            "--test-size",
            "0.25",
        ],
        spark,
    )
    paths = (f"{tmp_path}/{name}" for name in ("requests.json", "model", "answers"))
    cli.main(["answer-requests", *paths, "--file-format", "text"], spark)
    responses = (
        spark.read.parquet(f"{tmp_path}/answers/responses").orderBy("line_no").collect()
    )
    assert [
        (row.line_no, row.http_status, len(row.predictions or [])) for row in responses
    ] == [
        (1, 200, 2),
        (2, 500, 0),
        (3, 400, 0),
    ]
    assert "n_rows=200" in capsys.readouterr().out


def test_cli_accepts_slo_and_batch_options_and_awaits_stream_termination(
    spark, odd_data, tmp_path
):
    cli.main(
        [
            "judge-load-tests",
            LOAD_RESPONSES.path_in(odd_data),
            f"{tmp_path}/runs",
            "--p95-ms",
            "0",
        ],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/runs/verdicts").filter("latency_ok").isEmpty()
    )
    input_paths = PREDICT_REQUESTS.path_in(odd_data), CHURN_MODELS.path_in(odd_data)
    cli.main(
        ["score-stream", *input_paths, f"{tmp_path}/stream", "--files-per-batch", "1"],
        spark,
    )
    assert not spark.read.parquet(f"{tmp_path}/stream/responses").isEmpty()


def test_every_cli_job_requires_path_arguments(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.build_parser().parse_args([job.__name__.replace("_", "-")])
        assert "the following arguments are required" in capsys.readouterr().err


def test_only_staged_dataframes_can_be_deleted(spark):
    staged_df = stage(spark.range(3), "discarded")
    with pytest.raises(KeyError):
        delete_staged(staged_df.select("id"))
    assert staged_df.count() == 3
    delete_staged(staged_df)
    assert not list_matching_names(spark, f"{get_checkpoint_dir(spark)}/discarded-*")


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
