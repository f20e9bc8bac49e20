"""Read raw CSV exports from a directory of files or from their two landing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayscope.sources.storage import exists, require_path
from stayscope.sources.tables import EXPORT_FILES, EXPORT_LINES, repartition_small_scan
from stayscope.sources.text_files import (
    read_first_lines,
    read_lines_after_first,
    read_numbered_lines,
)


@dataclass(frozen=True)
class Exports:
    """Raw exports: `files` has one row per CSV file with its header; `lines` has all other lines, numbered from 2."""

    files: DataFrame
    lines: DataFrame


def read_exports(spark: SparkSession, location: str, numbered: bool = True) -> Exports:
    """Read the `export_files` and `export_lines` tables at `location`, falling back to reading its files as CSV."""
    if exists(spark, EXPORT_FILES.path_in(location)):
        return Exports(
            EXPORT_FILES.read_from(spark, location),
            repartition_small_scan(EXPORT_LINES.read_from(spark, location)),
        )
    return read_csv_exports(spark, location, numbered)


def read_csv_exports(
    spark: SparkSession, location: str, numbered: bool = True
) -> Exports:
    """Read CSV files, each with its own header, from a file path, glob or directory tree.

    Line numbering requires an extra counting pass. If `numbered` is false, `line_no` is null and the files
    are read once.
    """
    files_df = read_first_lines(spark, require_path(spark, location, "exports"))
    if numbered:
        lines_df = read_numbered_lines(spark, location).filter("line_no > 1")
    else:
        lines_df = read_lines_after_first(spark, location).withColumn(
            "line_no", lit(None).cast("bigint")
        )
    return Exports(
        files_df.withColumnRenamed("first_line", "header_line"),
        lines_df.select(*EXPORT_LINES.columns),
    )


def csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files that share the same header, inferring the schema.

    A mismatched header raises an error; by default, Spark would silently misalign that file's columns.
    """
    path = require_path(spark, location, "exports")
    return spark.read.csv(path, header=True, inferSchema=True, enforceSchema=False)
