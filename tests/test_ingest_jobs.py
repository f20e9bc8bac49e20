"""Test the export ingestion jobs against real CSV files."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stayscope import CHURN
from stayscope.functions.csv_text import parse_decimal, whole_number
from stayscope.plans import ingest
from stayscope.queries.ingest_sql import LOADED_FEATURES, MERGED_FEATURES
from stayscope.sources.exports import read_csv_exports
from stayscope.sources.storage import create_local_df
from stayscope.sources.tables import (
    CUSTOMER_FEATURES,
    EXPORT_FILES,
    EXPORT_LINES,
    scan_feature_table,
)
from tests.helpers import assert_matches_sql, fetch_sql_rows
from tests.odd_tables import (
    HEADER,
    csv_line,
    generate_customers,
    make_edge_case_tables,
    write_edge_case_tables,
)


def write_csv(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


@pytest.fixture
def csv_folder(tmp_path) -> str:
    """Write the edge-case export tables as CSV files and return their root directory."""
    tables = make_edge_case_tables()
    for file_id, name, _, header in tables[EXPORT_FILES]:
        lines = [
            text
            for line_file_id, _, text in tables[EXPORT_LINES]
            if line_file_id == file_id
        ]
        write_csv(
            tmp_path / "csv" / str(file_id % 2) / name,
            *([] if header is None else [header]),
            *lines,
        )
    return str(tmp_path / "csv")


@pytest.mark.parametrize(
    ("cell", "whole", "decimal"),
    [
        ("12.0", 12, 12.0),
        ("+1.2e1", 12, 12.0),
        ("1200e-2", 12, 12.0),
        ("-.0e999999999999", 0, 0.0),
        ("12.5", None, 12.5),
        ("12.000000000000000001", None, 12.0),
        ("12.0000000000000000001", None, 12.0),
        ("0.99999999999999999999", None, 1.0),
        ("12." + "0" * 60, 12, 12.0),
        ("0." + "0" * 50 + "12e52", 12, 12.0),
        ("9007199254740993.0", 9007199254740993, 9007199254740992.0),
        ("9223372036854775808", None, 2.0**63),
        ("1e-999999999", None, 0.0),
        ("1e999999999", None, None),
        ("12 ", None, None),
        (".", None, None),
        ("1e", None, None),
    ],
)
def test_numeric_cells_are_parsed_by_decimal_value(spark, cell, whole, decimal):
    column = col("cell")
    parsed_df = create_local_df(spark, [(cell,)], "cell string").select(
        whole_number(column), parse_decimal(column)
    )
    assert tuple(parsed_df.first()) == (whole, decimal)


@pytest.mark.usefixtures("small_blocks")
def test_csv_load_matches_landing_tables_and_is_idempotent(
    spark, odd_data, csv_folder, tmp_path, caplog
):
    target = f"{tmp_path}/table"
    with caplog.at_level(logging.INFO):
        ingest.load_feature_table(spark, csv_folder, target)
        report = ingest.load_feature_table(spark, csv_folder, target)
    assert_matches_sql(spark.read.parquet(target), odd_data, LOADED_FEATURES)
    assert (report.n_rows, report.n_refused_files) == (
        len(fetch_sql_rows(odd_data, LOADED_FEATURES)),
        3,
    )
    assert (
        "['Call  Failure', 'Subscription  Length', 'Charge  Amount', 'Churn'] and repeats ['Age']"
        in caplog.text
    )
    assert "customer_value:double" in report.schema


@pytest.mark.usefixtures("small_blocks")
def test_lines_are_numbered_across_blocks(spark, tmp_path):
    lines = [f"line {line_no}" + "x" * (line_no % 90) for line_no in range(1, 400)]
    write_csv(
        tmp_path / "windows file.csv",
        "\N{BYTE ORDER MARK}" + lines[0],
        *lines[1:],
        ending="\r\n",
    )
    exports = read_csv_exports(spark, str(tmp_path))
    assert [row.header_line for row in exports.files.collect()] == lines[:1]
    numbered_lines = (
        exports.lines.select("line_no", "line_text").orderBy("line_no").collect()
    )
    assert list(map(tuple, numbered_lines)) == list(enumerate(lines, 1))[1:]


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No exports"):
        ingest.load_feature_table(spark, f"{tmp_path}/none", f"{tmp_path}/table")


def test_existing_table_is_preserved_if_no_file_is_valid(spark, tmp_path):
    target = f"{tmp_path}/table"
    ingest.load_feature_table(
        spark,
        write_csv(tmp_path / "good.csv", HEADER, *map(csv_line, generate_customers(3))),
        target,
    )
    with pytest.raises(ValueError, match=r"lacks the headers \['Status', 'Churn'\]"):
        header = HEADER.replace("Churn", "churn").replace("Status", " Status")
        ingest.load_feature_table(
            spark, write_csv(tmp_path / "bad.csv", header, "1"), target
        )
    assert spark.read.parquet(target).count() == 3


def test_header_only_file_produces_empty_table(spark, tmp_path):
    report = ingest.load_feature_table(
        spark, write_csv(tmp_path / "empty.csv", HEADER), f"{tmp_path}/table"
    )
    assert report.n_rows == 0
    assert scan_feature_table(spark, f"{tmp_path}/table").columns == CHURN.columns


def test_uniform_csv_loads_into_catalog_with_inferred_schema(spark, tmp_path):
    rows = generate_customers(20)
    write_csv(
        tmp_path / "csv" / "a.csv",
        f"Extra.one,{HEADER}",
        *(f"x,{csv_line(row)}" for row in rows),
    )
    ingest.load_uniform_csv(
        spark, f"{tmp_path}/csv", "table:uniform_features", file_format="orc"
    )
    df = scan_feature_table(spark, "table:uniform_features")
    assert df.dtypes == [(field.name, field.data_type) for field in CHURN.fields]
    assert Counter(map(tuple, df.collect())) == Counter(
        tuple(row[name] for name in CHURN.columns) for row in rows
    )


def test_uniform_csv_requires_exact_header_names(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", HEADER.replace("Call  ", "Call ").replace("Churn", "CHURN")
    )
    with pytest.raises(ValueError, match=r"\['Call  Failure', 'Churn'\]"):
        ingest.load_uniform_csv(spark, path, f"{tmp_path}/table")


def test_quarantined_lines_include_file_name_and_reason(spark, tmp_path):
    (row,) = generate_customers(1)
    path = write_csv(
        tmp_path / "a.csv", HEADER, csv_line(row), csv_line(row, age="old"), "", "1,x"
    )
    lines = (
        ingest.quarantine_bad_lines(spark, path, f"{tmp_path}/quarantine")
        .orderBy("line_no")
        .collect()
    )
    assert [(line.line_no, line.bad_columns, line.reason) for line in lines] == [
        (3, ["age"], "unreadable cells"),
        (5, ["complains"], "wrong field count and unreadable cells"),
    ]
    assert lines[0].file_name.endswith("/a.csv")


def test_upsert_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    source = CUSTOMER_FEATURES.path_in(odd_data)
    target = f"{tmp_path}/merged"
    files = make_edge_case_tables()[EXPORT_FILES]
    for file_id in (3, 8, 1):
        export_dir = write_edge_case_tables(
            tmp_path / str(file_id),
            export_files=[row for row in files if row[0] == file_id],
        )
        ingest.upsert_feature_table(spark, export_dir, source, target)
    # Simulate a partial snapshot left by an interrupted upsert.
    write_csv(
        tmp_path / "merged" / "snapshot-00000004" / "part-0.parquet", "unfinished"
    )
    report = ingest.upsert_feature_table(spark, odd_data, source, target)
    assert (report.n_inserted, report.n_updated) == (0, 0)
    expected_sql = f"SELECT * EXCLUDE (file_id, change) FROM ({MERGED_FEATURES})"
    assert_matches_sql(scan_feature_table(spark, target), odd_data, expected_sql)


def test_upsert_reports_row_counts(spark, odd_data, tmp_path):
    report = ingest.upsert_feature_table(
        spark, odd_data, CUSTOMER_FEATURES.path_in(odd_data), str(tmp_path)
    )
    merged_rows = fetch_sql_rows(odd_data, MERGED_FEATURES)
    change_counts = Counter(row["change"] for row in merged_rows)
    n_lines = sum(
        bool(text.strip(" ")) for _, _, text in make_edge_case_tables()[EXPORT_LINES]
    )
    n_applied = sum(row["file_id"] is not None for row in merged_rows)
    assert report == ingest.MergeReport(
        change_counts["inserted"], change_counts["updated"], n_lines - n_applied
    )


@pytest.mark.usefixtures("small_blocks")
def test_load_skips_only_first_line(spark, tmp_path):
    lines = [
        *map(csv_line, generate_customers(300)),
        HEADER,
        "\t",
        "\x00",
        "#1,2",
        '"a,b"\\',
    ]
    report = ingest.load_feature_table(
        spark, write_csv(tmp_path / "one.csv", HEADER, *lines), f"{tmp_path}/table"
    )
    assert report.n_rows == len(lines)


def test_all_rejected_files_are_recorded_with_missing_headers(spark, tmp_path):
    write_csv(
        tmp_path / "csv" / "good.csv", HEADER, *map(csv_line, generate_customers(3))
    )
    missing_headers = {f"{i}.csv": CHURN.headers[i % 14] for i in range(21)}
    for name, missing_header in missing_headers.items():
        write_csv(
            tmp_path / "csv" / name,
            ",".join(header for header in CHURN.headers if header != missing_header),
        )
    assert (
        ingest.load_feature_table(
            spark, f"{tmp_path}/csv", f"{tmp_path}/table"
        ).n_refused_files
        == 21
    )
    rejected_files = spark.read.parquet(f"{tmp_path}/table_refused").collect()
    assert {
        Path(row.file_name).name: row.missing_headers for row in rejected_files
    } == {k: [v] for k, v in missing_headers.items()}
