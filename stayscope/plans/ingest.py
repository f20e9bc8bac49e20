"""Jobs that ingest raw CSV exports into the feature table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from stayscope.functions.csv_text import is_data_line
from stayscope.operators.exports import (
    validate_headers,
    parse_export_rows,
    find_malformed_lines,
    format_header_error,
    map_headers_to_columns,
)
from stayscope.operators.feature_table import merge_updates
from stayscope.sources.exports import Exports, csv_scan, read_exports
from stayscope.sources.tables import (
    Options,
    scan_feature_table,
    read_parquet_like,
    overwrite_table,
    require_columns,
)
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    schema: str
    n_rows: int
    n_refused_files: int = 0


@dataclass(frozen=True)
class MergeReport:
    """Counts of inserted customers, updated customers and ignored data lines. A line is ignored if its file
    is invalid, it has no customer id, or a newer line supersedes it."""

    n_inserted: int
    n_updated: int
    n_ignored: int


def load_feature_table(
    spark: SparkSession,
    exports: str,
    target: str,
    file_format: str = "parquet",
    options: Options | None = None,
    spec: FeatureSpec = CHURN,
    refusals: str | None = None,
    keep: Sequence[str] = (),
) -> LoadReport:
    """Overwrite the feature table with the rows of all valid exports, using the given format and options.

    Files with an invalid header are recorded, with their missing or duplicate headers, in the `refusals` table
    (default `<target>_refused`). If no file is valid, the job fails and leaves the feature table unchanged.

    `keep` lists lineage columns, such as `file_id` and `line_no`, to store with each row.
    """
    raw_exports = read_exports(spark, exports, numbered="line_no" in keep)
    n_rejected = _reject_invalid_files(
        raw_exports, refusals or f"{target.rstrip('/')}_refused", spec
    )
    rows = parse_export_rows(raw_exports, spec).selectExpr(*keep, *spec.columns)
    return _overwrite_and_report(rows, target, file_format, options, n_rejected)


def load_uniform_csv(
    spark: SparkSession,
    exports: str,
    target: str,
    file_format: str = "parquet",
    options: Options | None = None,
    spec: FeatureSpec = CHURN,
) -> LoadReport:
    """Overwrite the feature table from CSV files that share one header, keeping the types Spark infers.

    Intended for clean exports: a single malformed value causes its whole column to be inferred as string.
    """
    raw = require_columns(csv_scan(spark, exports), spec.headers)
    return _overwrite_and_report(
        map_headers_to_columns(raw, spec), target, file_format, options
    )


def _reject_invalid_files(exports: Exports, refusals: str, spec: FeatureSpec) -> int:
    headers = validate_headers(exports.files, spec)
    rejected = headers.filter("NOT valid").select(
        "file_id", "file_name", "missing_headers", "doubled_headers"
    )
    overwrite_table(rejected, refusals)
    n_rejected, reason = 0, "there is no file"
    for _, name, missing, duplicates in rejected.toLocalIterator():
        n_rejected = n_rejected + 1
        reason = f"{name} {format_header_error(missing, duplicates)}"
        log.warning("Refused: %s", reason)
    if headers.filter("valid").isEmpty():
        raise ValueError(
            f"No export can be loaded ({n_rejected} refused, listed in {refusals}): {reason}"
        )
    return n_rejected


def _overwrite_and_report(
    df: DataFrame,
    target: str,
    file_format: str,
    options: Options | None,
    n_rejected: int = 0,
) -> LoadReport:
    write_metrics = Observation()
    overwrite_table(
        df.observe(write_metrics, count("*").alias("n_rows")),
        target,
        file_format,
        options,
    )
    report = LoadReport(
        df.schema.simpleString(), write_metrics.get["n_rows"], n_rejected
    )
    log.info(
        "Loaded %d rows into %s with schema %s", report.n_rows, target, report.schema
    )
    return report


def quarantine_bad_lines(
    spark: SparkSession, exports: str, target: str, spec: FeatureSpec = CHURN
) -> DataFrame:
    """Overwrite the quarantine table with the malformed lines of valid exports, each with its file and reason."""
    lines = find_malformed_lines(read_exports(spark, exports), spec)
    overwrite_table(lines, target)
    return read_parquet_like(spark, target, lines)


def merged_feature_table(
    spark: SparkSession, path: str, spec: FeatureSpec = CHURN
) -> VersionedTable:
    """Return the table maintained by `upsert_feature_table`, with each row's lineage and latest change type."""
    lineage_ddl = "landed_at timestamp, file_id bigint, line_no bigint"
    schema = f"{spec.key} bigint, {spec.columns_ddl}, {lineage_ddl}, change string"
    return VersionedTable(spark, path, schema, [spec.key])


def upsert_feature_table(
    spark: SparkSession,
    exports: str,
    feature_table: str,
    target: str,
    spec: FeatureSpec = CHURN,
) -> MergeReport:
    """Upsert customers from exports into a versioned copy of the feature table.

    The first run creates the copy. Each run then adds a snapshot, so an interrupted merge changes nothing, and
    `target` can be passed to any job as its feature table.
    """
    raw_exports = read_exports(spark, exports)
    table = merged_feature_table(spark, target, spec)
    if table.next_version() == 0:
        original = require_columns(
            scan_feature_table(spark, feature_table, spec), [spec.key]
        )
        lineage_exprs = (
            "timestamp(null) AS landed_at",
            "bigint(null) AS file_id",
            "bigint(null) AS line_no",
        )
        table.replace(
            original.selectExpr("*", *lineage_exprs, "'unchanged' AS change"), 0
        )

    counts = Observation()
    merged = merge_updates(
        table.read(), parse_export_rows(raw_exports, spec), spec
    ).observe(
        counts,
        *(
            count_if(col("change") == change).alias(change)
            for change in ("inserted", "updated")
        ),
        count_if("applied").alias("applied"),
    )
    table.replace(merged.drop("applied"), table.next_version())
    n_lines = raw_exports.lines.filter(is_data_line(col("line_text"))).count()
    report = MergeReport(
        counts.get["inserted"], counts.get["updated"], n_lines - counts.get["applied"]
    )
    log.info("Merged into %s: %s", target, report)
    return report
