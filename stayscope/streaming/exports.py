"""Streaming ingestion of export lines into the feature history."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.clock import utc_day
from stayscope.operators.exports import validate_headers, parse_export_rows
from stayscope.sources.daily_log import DailyPartitionedLog
from stayscope.sources.exports import Exports
from stayscope.sources.versioned import VersionedTable
from stayscope.spec import CHURN
from stayscope.streaming.export_feed import start_export_stream, pending_files_table
from stayscope.streaming.runner import AVAILABLE_NOW, Pace


def feature_history(spark: SparkSession, output: str) -> DailyPartitionedLog:
    schema = f"file_id bigint, line_no bigint, landed_day date, customer_id bigint, {CHURN.columns_ddl}"
    return DailyPartitionedLog(spark, f"{output}/history", schema, day="landed_day")


def rejected_files_table(spark: SparkSession, output: str) -> VersionedTable:
    headers_ddl = "missing_headers array<string>, doubled_headers array<string>"
    schema = f"file_id bigint, file_name string, reason string, {headers_ddl}"
    return VersionedTable(spark, f"{output}/refused", schema, ["file_id"])


def ingest_exports(
    spark: SparkSession, lines: str, files: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each data line of a valid export to the feature history exactly once, and record rejected files.

    Lines that arrive before their file's metadata are buffered, and the file is recorded as unknown in the meantime.
    """

    def write_batch(exports: Exports, batch_id: int) -> None:
        session = exports.lines.sparkSession
        history = feature_history(session, output)
        parsed_df = parse_export_rows(exports).withColumn(
            "landed_day", utc_day("landed_at")
        )
        history.append(parsed_df.selectExpr(*history.columns), batch_id)
        unknown_files_df = (
            pending_files_table(session, output)
            .read(before=batch_id + 1)
            .select("file_id")
            .distinct()
        )
        rejected_df = (
            validate_headers(exports.files)
            .filter("NOT valid")
            .unionByName(unknown_files_df, allowMissingColumns=True)
            .withColumn(
                "reason",
                when(col("valid").isNull(), "unknown file").otherwise("invalid header"),
            )
        )
        rejected_table = rejected_files_table(session, output)
        rejected_table.replace(rejected_df.select(*rejected_table.columns), batch_id)

    return start_export_stream(spark, lines, files, output, pace, write_batch)
