"""Read raw prediction requests. Bodies are not validated here, so no request is dropped."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.storage import require_path
from stayscope.sources.tables import read_table, require_columns, repartition_small_scan
from stayscope.sources.text_files import read_numbered_lines


def scan_requests(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Return each request's key columns followed by its `body`.

    Table sources are keyed by `request_id`. With the "text" format, each line is one request,
    keyed by `file_name` and `line_no`.
    """
    if file_format == "text":
        lines_df = read_numbered_lines(spark, require_path(spark, source, "requests"))
        return lines_df.selectExpr("file_name", "line_no", "line_text AS body")
    columns = ["request_id", "body"]
    return repartition_small_scan(
        require_columns(
            read_table(spark, source, "requests", file_format), columns
        ).select(*columns)
    )
